"""Quality rules from how well public tokeniser vocabularies fit a text.

Text that a vocabulary was made for takes few tokens. Markup debris, shouting,
broken encodings and word salad take more of them, fall back to single bytes or
repeat few tokens. What is normal depends on the language, so every measure has
a band per language around its quartiles over the whole corpus.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patent_spark.llm.words import Memo, WordHasher, covered, texts, window_hashes
from patent_spark.sources.tables import checkpointed, read_table

SYMBOLS = b"#*$%&|<>"
NOT_CHARACTERS = b" \t\n\r\v\f" + bytes(range(0x80, 0xC0))  # white space, and the later bytes of a character
MEASURES = ("chars_per_piece", "chars_per_byte_token", "byte_fallback", "token_entropy")
# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabularies:
    """Token measures of a text under a vocabulary with byte fallback and a multilingual byte-level one."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        bytewise = tiktoken.Encoding("multilingual", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        size = pieces.get_piece_size()
        self._is_byte = np.array([pieces.is_byte(k) for k in range(size)])
        most = 0xFFFF - size

        def encode(word: bytes) -> bytes:
            """The word's pieces, then its number of byte-level tokens as values above all pieces."""
            text = word.decode()
            times, rest = divmod(len(bytewise.encode_ordinary(" " + text)), most)
            return np.array(pieces.encode(text) + [size + most] * times + [size + rest], np.uint16).tobytes()

        self._words = Memo(encode, limit=500_000)

    def measure(self, words: list[bytes], n_chars: int) -> tuple[int, float, float, float, float]:
        """Number of pieces, then the values of :data:`MEASURES`."""
        size = len(self._is_byte)
        found = np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.uint16)
        ids = found[found < size]
        n_tokens = int(found[found >= size].sum(dtype=np.int64)) - size * (len(found) - len(ids))
        counts = np.bincount(ids, minlength=size)
        shares = counts[counts > 0] / len(ids)
        entropy = float(-(shares * np.log2(shares)).sum()) / math.log2(max(2, len(ids)))
        return len(ids), n_chars / len(ids), n_chars / n_tokens, counts[self._is_byte].sum() / len(ids), entropy


_loaded: dict[str, Vocabularies] = {}
_hash_words = WordHasher()


def _surface(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, and words in three-word windows that occur again."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(_hash_words(text), 3)
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = int(covered(np.flatnonzero(times[place] > 1), 3, len(words)).sum())
    return len(text.translate(None, NOT_CHARACTERS)), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def judge_quality(docs: DataFrame, vocabularies: str, group: str = "lang", width: float = 3, settled: int = 400, least: int = 100) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``docs`` needs ``doc_id``, ``text`` and the ``group`` column. A text fails
    the base rules with fewer than 50 words, or if over half of its words lie in
    repeated three-word windows. Of the others, each measure must lie within
    ``width`` quartile distances of its group's median. Texts under ``settled``
    tokens vary more and get a band wider by the root of what they lack; so do
    groups with fewer than ``least`` such texts, whose quartiles are less certain.
    In a group of up to four texts, none stands out. The default ``width`` is
    chosen to lose less than one in a hundred clean texts. Returns one row per
    input row: ``doc_id``, the counts, the measures, ``base_failed`` and ``kept``.
    A null text has no words and fails. Null group values form one group.
    """
    docs = docs.select("doc_id", "text", F.col(group).cast("string").alias("grp"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")

    def measured(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _loaded.get(vocabularies) or _loaded.setdefault(vocabularies, Vocabularies(vocabularies))
        for part in parts:
            rows = []
            for text in texts(part):
                words = text.split()
                surface = _surface(text, words)
                rows.append((len(words), *surface, *(known.measure(words, surface[0]) if words else (0, None, None, None, None))))
            kinds = [pa.int64()] * len(counts) + [pa.float64()] * len(MEASURES)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * len(kinds), kinds)]
            yield pa.record_batch([part.column("doc_id"), part.column("grp"), *columns], ["doc_id", "grp", *counts, *MEASURES])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, grp string, {', '.join(f'{c} long' for c in counts)}, {', '.join(f'{m} double' for m in MEASURES)}"
    found = checkpointed(docs.mapInArrow(measured, schema).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    bands = found.filter("not base_failed").groupBy(F.col("grp").alias("band")).agg(
        F.count("*").alias("texts"), *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in MEASURES])
    slack = width * F.sqrt(F.greatest(F.lit(1.0), settled / F.greatest(F.lit(1), F.col("n_tokens")))) * F.sqrt(F.greatest(F.lit(1.0), least / F.col("texts")))
    least_spread = F.lit(0.01)  # where most texts measure the same, a small difference is still normal
    inside = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col(f"{m}_q")[k] for k in range(3))
        inside &= F.abs(F.col(m) - middle) <= slack * F.greatest(high - low, least_spread)
    verdict = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return (found.join(bands, F.col("grp").eqNullSafe(F.col("band")), "left")
            .select("doc_id", *counts, *MEASURES, "base_failed", verdict.alias("kept")))


def quality_verdicts(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Surface counts, tokeniser measures and the verdict for every document.

    ``vocabularies`` is the folder with the vocabulary files, by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    found = judge_quality(read_table(spark, data_dir, "documents"), vocabularies or os.environ["TOKENIZER_DIR"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
