"""Packing of tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how sequences are filled, so the
plan is made on the Spark driver from at most ``capacity`` numbers, whatever the
size of the corpus. A configuration is a set of lengths that fit one sequence.
The linear program over all configurations is solved by multiplicative weights:
each round prices the lengths by how little they are covered so far, and a
knapsack dynamic program finds the configuration worth most. The solution is
rounded down, and best fit places what is left. Spark then numbers the pieces of
each length and hands every one its place.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from patent_spark.llm.words import Memo, batches, texts
from patent_spark.sources.tables import checkpointed, read_table

Plan = list[tuple[Counter, int]]  # configurations with the number of sequences that follow each
END = (0).to_bytes(4, "little")  # the token that ends each document
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # of ASCII, without the apostrophe, which may belong to a word
RANKED_TOGETHER = 1_000_000
# Shares of the solution that rounding tries to leave to best fit, which fills gaps better with more loose pieces.
LOOSE = (0, 0.1, 0.3, 1)


class TokenBytes:
    """Token ids of whole texts as little-endian 32-bit values, word by word.

    The vocabulary never joins characters across white space and ignores the
    case of ASCII letters, so the ids of a text are those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._words = Memo(self._encode, limit=700_000)
        # Lower-case Latin letters as the vocabulary spells their bytes.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._letters = {k: spell(chr(k))[0][0] for k in range(0x61, 0x180) if chr(k).isalpha() and chr(k).lower() == chr(k)}

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if self._letters.keys() >= set(map(ord, text)):  # one run of letters that normalisation leaves as it is
            return np.array([token.id for token in self._merge(text.translate(self._letters))], "<u4").tobytes()
        # Punctuation after a letter has tokens of its own.
        head = text.rstrip(PUNCTUATION)
        if head != text and ord(head[-1:] or " ") in self._letters:
            return self._words[head.encode()] + self._words[text[len(head):].encode()]
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: bytes) -> bytes:
        if b"<|" in text:  # may spell a special token, whose case counts
            return np.array(self._tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self._words.__getitem__, text.lower().split()))


_loaded: dict[str, TokenBytes] = {}


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    A document's tokens end with id 0, so a null or empty text has one token.
    Only documents longer than ``capacity`` are cut.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _loaded.get(tokenizer) or _loaded.setdefault(tokenizer, TokenBytes(tokenizer))
        for part in parts:
            fields = [("doc_id", part.schema.field("doc_id").type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
            fields += [("ids", pa.list_(pa.int32()))] * with_ids

            def pieces() -> Iterator[tuple]:
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts(part)):
                    ids = encode(text) + END
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start: start + 4 * capacity]
                        yield (doc_id, k, start // 4, len(own) // 4, zlib.crc32(own)) + ((np.frombuffer(own, "<i4"),) if with_ids else ())

            yield from batches(pieces(), pa.schema(fields))

    return docs.mapInArrow(cut, schema)


def _best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """The lengths, repeats allowed, that fit ``capacity`` and have the highest total price."""
    worth = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(int(lengths[0]), capacity + 1):
        fitting = lengths[: np.searchsorted(lengths, room, side="right")]
        value = worth[room - fitting] + prices[: len(fitting)]
        best = int(np.argmax(value))
        worth[room], last[room] = value[best], fitting[best]
    found, room = Counter(), capacity
    while room >= lengths[0]:
        found[int(last[room])] += 1
        room -= int(last[room])
    return found


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = 300) -> Plan:
    """Configurations that hold ``histogram`` (length to count) in few sequences of ``capacity``."""
    left = {length: count for length, count in histogram.items() if count}
    if not left:
        return []
    lengths = np.array(sorted(left))
    wanted = np.array([left[length] for length in lengths.tolist()], float)
    place = {length: k for k, length in enumerate(lengths.tolist())}
    cover = np.zeros(len(lengths))
    used: Counter = Counter()
    for _ in range(rounds):
        # A longer piece is harder to place, so its price starts higher.
        prices = lengths / capacity * np.exp(-cover)
        found = _best_configuration(lengths, prices, capacity)
        step = min(wanted[place[length]] / n for length, n in found.items())
        used[frozenset(found.items())] += step
        for length, n in found.items():
            cover[place[length]] += step * n / wanted[place[length]]
    weights = [(items, weight / max(1, cover.max())) for items, weight in used.most_common()]
    return min((_rounded(weights, dict(left), share, capacity) for share in LOOSE), key=lambda plan: sum(times for _, times in plan))


def _rounded(weights: list[tuple[frozenset, float]], left: dict[int, int], share: float, capacity: int) -> Plan:
    """Whole sequences for all but ``share`` of every configuration's weight, and best fit for the rest of ``left``."""
    plan: Plan = []
    for items, weight in weights:
        times = min([int(weight * (1 - share)), *(left[length] // n for length, n in items)])
        if times:
            plan.append((Counter(dict(items)), times))
            for length, n in items:
                left[length] -= times * n
    return _best_fit(plan, left, capacity)


def _best_fit(plan: Plan, left: dict[int, int], capacity: int) -> Plan:
    """Put the remaining lengths, longest first, where they leave the least room; equal sequences are filled together."""
    by_room: dict[int, Plan] = {}
    for items, times in plan:
        by_room.setdefault(capacity - sum(length * n for length, n in items.items()), []).append((items, times))
    rooms = sorted(by_room)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                full, rest = divmod(count, fit)
                new, count = [(Counter({length: fit}), full)] * bool(full) + [(Counter({length: rest}), 1)] * bool(rest), 0
            else:
                room = rooms[at]
                items, times = by_room[room].pop()
                fit = min(room // length, count)
                full = min(times, count // fit)
                new, count = [(items + Counter({length: fit}), full)], count - fit * full
                if times > full:
                    by_room[room].append((items, times - full))
                if not by_room[room]:
                    del by_room[room], rooms[at]
            for items, times in new:
                room = capacity - sum(size * n for size, n in items.items())
                if room not in by_room:
                    bisect.insort(rooms, room)
                by_room.setdefault(room, []).append((items, times))
    return [group for groups in by_room.values() for group in groups]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` (``length`` of 1 to ``capacity``) its ``sequence_id`` and ``offset``.

    Rows need ``doc_id`` and ``piece`` for a stable order. Sequences are filled
    from offset 0 without gaps. Other columns are kept; ties and repeated rows
    are placed one by one; an empty table stays empty.
    """
    pieces = checkpointed(pieces)
    salts = 1 + pieces.count() // RANKED_TOGETHER
    row, salt = F.struct("*").alias("row"), F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).alias("salt")
    rows = pieces.select(row, "length", salt)
    counts = rows.groupBy("length", "salt").count()
    before = counts.select("length", "salt", (F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    starts, places, base, taken = [], [], 0, Counter()
    for items, times in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in items.items():
            starts.append((length, taken[length]))
            places.append((taken[length], n, base, offset))
            taken[length] += n * times
            offset += n * length
        base += times
    order = sorted(range(len(starts)), key=starts.__getitem__)
    table = pieces.sparkSession.sparkContext.broadcast((
        np.array([starts[k][0] << 48 | starts[k][1] for k in order], np.int64), np.array([places[k] for k in order], np.int64).reshape(-1, 4)))

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, slots = table.value
        for part in parts:
            length, rank = (part.column(name).to_numpy() for name in ("length", "rank"))
            first, n, sequence, offset = slots[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            yield pa.record_batch([part.column("row"), pa.array(sequence + (rank - first) // n), pa.array(offset + (rank - first) % n * length)],
                                  ["row", "sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")) - 1
    ranked = rows.withColumn("number", number).join(before, ["length", "salt"]).select("row", "length", (F.col("number") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, f"row {rows.schema['row'].dataType.simpleString()}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document as token pieces with their places in training sequences of 2048 tokens.

    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenised_pieces(read_table(spark, data_dir, "documents"), tokenizer, capacity), capacity)
