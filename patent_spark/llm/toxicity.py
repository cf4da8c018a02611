"""Toxicity scores from logistic regression over hashed words, stems, word pairs and skip-grams.

FTRL-proximal training gives every weight its own rate and sets most weights to
zero, so the model is a small table that is broadcast to score the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from patent_spark.llm.words import WORD_BYTES, WordHasher, mixed, texts, window_hashes
from patent_spark.sources.tables import read_table

WEIGHTS = 1 << 18
BIAS = WEIGHTS
# Words that share their first bytes mostly share their stem, which helps with inflected and compound words.
STEM_BYTES = 6
_hash_words = WordHasher(WORD_BYTES)


def _features(text: bytes) -> np.ndarray:
    """Numbers of the distinct words and stems, neighbouring pairs and pairs with one word between, and the bias."""
    hashes, stems = _hash_words(text), _hash_words(text, first=STEM_BYTES)
    skips = mixed(hashes[:-2] * np.uint64(3) + hashes[2:])
    found = np.concatenate([mixed(hashes), mixed(stems + np.uint64(1)), window_hashes(hashes, 2), skips]) % np.uint64(WEIGHTS)
    return np.append(np.unique(found).astype(np.int32), np.int32(BIAS))


def _train(rows: list[tuple[np.ndarray, int]], passes: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Weights after FTRL-proximal steps over all rows, one row at a time."""
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    lasso = np.full(WEIGHTS + 1, l1)
    lasso[BIAS] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - lasso[at], 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, label = rows[k]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / rate * w
            n[at] += slope * slope
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, passes: int = 4, rate: float = 0.3, l1: float = 0.08, l2: float = 1.0) -> dict[int, float]:
    """Fit the classifier on at most ``max_rows`` labelled documents and return its non-zero weights.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1; nulls are not used, of several labels the highest
    counts). The sample takes the smallest hashes of the ids and is trained in one
    task, in the order of the ids, so that equal input gives equal weights. ``l1`` is
    the sparsity per root of the number of rows, as chance slopes add up that way.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def train(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(doc_id, text, label) for part in parts for doc_id, text, label in zip(part.column("doc_id").to_pylist(), map(_features, texts(part)), part.column("toxic").to_pylist())]
        if seen:
            seen.sort(key=lambda row: (row[0], len(row[1])))
            found = _train([(features, label) for _, features, label in seen], passes, rate, l1 * len(seen) ** 0.5, l2)
            used = np.append(np.flatnonzero(found[:BIAS]), BIAS)
            yield pa.record_batch([pa.array(used), pa.array(found[used])], ["feature", "weight"])

    return {row.feature: row.weight for row in rows.repartition(1).mapInArrow(train, "feature long, weight double").collect()}


def score(docs: DataFrame, model: dict[int, float]) -> DataFrame:
    """Score every text from 0 to 1: ``doc_id``, ``score``.

    A null or empty text has the score of the bias alone. A model that was
    fitted without labels is empty and scores everything 0.
    """
    docs = docs.select("doc_id", "text")
    weights = np.zeros(WEIGHTS + 1)
    weights[list(model)] = list(model.values())
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    trained = bool(model)

    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            totals = np.array([shared.value[_features(text)].sum() for text in texts(part)], float)
            yield pa.record_batch([part.column("doc_id"), pa.array(trained / (1 + np.exp(-np.clip(totals, -30, 30))))], ["doc_id", "score"])

    return docs.mapInArrow(scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels, chosen by id, is held out for measuring the scores."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
