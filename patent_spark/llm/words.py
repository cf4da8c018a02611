"""Words, word hashes and window hashes shared by the text operators.

The functions work on UTF-8 bytes inside Spark tasks. Words are runs of
characters other than ASCII white space, which is what ``bytes.split`` gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of the rolling hashes over bytes and over words.
BYTE_BASE = 0xC2B2AE3D27D4EB4F
WINDOW_BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = b" \t\n\r\v\f"
LOWER = bytes(range(256)).lower()
BLOCK = 4 << 20
# Only ASCII digits and letters and all other characters beyond ASCII make words in a comparison of wording; A-Z count as a-z.
WORD_BYTES = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if c > 0x7F or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


class Memo(dict):
    """Results of ``make`` by word. Once ``limit`` are held, those not asked for again are dropped, so memory stays bounded."""

    def __init__(self, make: Callable[[bytes], object], limit: int = 250_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word: bytes):
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        steps = np.ones((2, 2 * n), np.uint64)
        steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 1 << 64)
        _powers[base] = tuple(np.cumprod(steps, axis=1, dtype=np.uint64))
    return _powers[base]


def _run_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, base: int) -> np.ndarray:
    """Rabin-Karp hash of the values in each run from a start to an end, from running sums modulo 2**64."""
    up, down = _powers_of(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[: len(sums)][starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    return _run_hashes(hashes, slice(0, len(hashes) - size + 1), slice(size, None), WINDOW_BASE)


class WordHasher:
    """Hashes all words of a text at once. ``alike`` maps every byte to the one that it counts as; white space parts words."""

    def __init__(self, alike: bytes = bytes(range(256))):
        table = np.frombuffer(alike, np.uint8)
        self._inside = ~np.isin(table, np.frombuffer(WHITE_SPACE, np.uint8))
        self._values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(WINDOW_BASE))[table]

    def __call__(self, text: bytes, first: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, of its ``first`` bytes if given."""
        found = []
        for start, end in _blocks(text):
            data = np.frombuffer(text, np.uint8, end - start, start)
            inside = np.zeros(len(data) + 2, bool)
            inside[1:-1] = self._inside[data]
            turns = np.flatnonzero(inside[1:] != inside[:-1])
            starts, ends = turns[::2], turns[1::2]
            found.append(_run_hashes(self._values[data], starts, ends if first is None else np.minimum(ends, starts + first), BYTE_BASE))
        return np.concatenate(found) if found else np.empty(0, np.uint64)


def _blocks(text: bytes) -> Iterator[tuple[int, int]]:
    """Parts of at most ``BLOCK`` bytes that end behind white space, so that hashing a very long text takes bounded memory."""
    start = 0
    while len(text) - start > BLOCK:
        end = 1 + max(text.rfind(byte, start, start + BLOCK) for byte in WHITE_SPACE)
        if not end:
            break
        yield start, end
        start = end
    if start < len(text):
        yield start, len(text)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order says nothing about their words."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(np.asarray(starts) + size, n_words), -1)
    return np.cumsum(edges[:-1]) > 0


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as the signed 64-bit integers that Spark has."""
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def texts(batch: pa.RecordBatch | pa.Table, column: str = "text") -> Iterator[bytes]:
    """The column's values as UTF-8 bytes; a null counts as an empty text."""
    values = batch.column(column).cast(pa.binary())
    return (value.as_py() or b"" for value in values)


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``size`` of the given rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)
