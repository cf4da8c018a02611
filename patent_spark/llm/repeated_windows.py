"""Removal of word passages that an earlier document already holds.

Rabin-Karp hashes stand for every window of consecutive words. A window is
removed from a document when the same words also begin a window in a document
with a smaller id; removed windows that touch merge into maximal intervals.

Most windows occur once, and sending each of them through a shuffle would cost
several times the input. Each window is therefore first filed under its
smallest short-run hash, which equal windows share and neighbouring windows
mostly share too. Only windows filed under a hash that two documents hold can
repeat; Spark counts those one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patent_spark.llm.words import WordHasher, covered, signed, texts, window_hashes
from patent_spark.sources.tables import read_table

SHORT_RUN = 8
_hash_words = WordHasher()


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` consecutive values, by doubling."""
    have = 1
    while have * 2 <= span:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (span - have)], values[span - have:]) if span > have else values


def _windows(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text, its hash and the hash that it is filed under."""
    hashes = _hash_words(text)
    if len(hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    run = min(SHORT_RUN, size)
    return window_hashes(hashes, size), _smallest(window_hashes(hashes, run), size - run + 1)


def remove_repeated_windows(docs: DataFrame, size: int = 50) -> DataFrame:
    """Cut the words that lie in a window of ``size`` words found in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used. Returns
    one row per input row: ``doc_id``, ``n_words``, ``removed`` (maximal word
    intervals, end exclusive) and ``kept_text`` (the remaining words joined by
    one space). All windows are judged on the input. A null text has no words.
    Rows that share an id never remove each other's words, so repeated rows
    give equal results; a row without an id loses nothing and removes nothing.
    Two different windows share a 64-bit hash about once in 10**19 pairs.
    """
    # Both joins below read the same shuffled texts, as long as rows without an id stay apart.
    nameless, docs = (docs.select("doc_id", "text").filter(f"doc_id is {state}") for state in ("null", "not null"))

    def filed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [np.unique(_windows(text, size)[1]) for text in texts(part)]
            yield pa.record_batch([part.column("doc_id").take(_rows(found)), signed(_joined(found))], ["doc_id", "run"])

    def candidates(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for text, runs in zip(texts(part), part.column("runs")):
                windows, under = _windows(text, size)
                found.append(np.unique(windows[np.isin(under, runs.values.to_numpy().view(np.uint64))]))
            yield pa.record_batch([part.column("doc_id").take(_rows(found)), signed(_joined(found))], ["doc_id", "window"])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text, repeated in zip(texts(part), part.column("repeated")):
                words, removed = text.split(), []
                if repeated.is_valid:
                    starts = np.flatnonzero(np.isin(window_hashes(_hash_words(text), size), repeated.values.to_numpy().view(np.uint64)))
                    gone = covered(starts, size, len(words))
                    turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                    removed = [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)]
                    words = [word for word, out in zip(words, gone) if not out]
                rows.append((len(words) + sum(r["end"] - r["start"] for r in removed), removed, b" ".join(words).decode()))
            counts, removed, kept = zip(*rows) if rows else ((), (), ())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.string())],
                                  ["doc_id", "n_words", "removed", "kept_text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.mapInArrow(filed, f"doc_id {id_type}, run long")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("run")
    open_docs = runs.join(shared, "run").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    windows = docs.join(open_docs, "doc_id").mapInArrow(candidates, f"doc_id {id_type}, window long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    repeated = windows.join(first, "window").filter("doc_id > low").groupBy("doc_id").agg(F.collect_set("window").alias("repeated"))
    return docs.join(repeated, "doc_id", "left").union(nameless.withColumn("repeated", F.lit(None))).mapInArrow(
        cut, f"doc_id {id_type}, n_words long, removed array<struct<start:long,end:long>>, kept_text string")


def _rows(found: list[np.ndarray]) -> pa.Array:
    return pa.array(np.repeat(np.arange(len(found)), [len(values) for values in found]))


def _joined(found: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier document already holds in runs of 50, and a digest of the rest."""
    cut = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return cut.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
