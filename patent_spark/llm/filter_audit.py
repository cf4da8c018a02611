"""How filters interact: what each one removes in every order of applying them.

A document is known by the set of filters that it fails, so a table of at most
``2 ** filters`` counts per part of the corpus answers every question about orders.
The states of a filter run are the sets of filters applied so far. Counting the
orders that reach a state and those that leave it gives the number of orders that
use each step between two states; with the documents removed in that step, this
gives both the course of every single order and each filter's Shapley total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patent_spark.llm.words import texts
from patent_spark.sources.tables import checkpointed, read_table

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# Bytes of a UTF-8 character after its first.
CONTINUATION = bytes(range(0x80, 0xC0))
# The number of orders grows with the factorial of the number of filters.
MOST_FILTERS = 7


def order_steps(n: int) -> list[tuple[int, int, int]]:
    """Every step ``(state before, filter, orders that take it)`` between sets of ``n`` filters.

    A set is a number with one bit per filter. Orders are counted forwards from the
    empty set and backwards from the full one.
    """
    full = (1 << n) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for k in range(n):
            if not state >> k & 1:
                reach[state | 1 << k] += reach[state]
    for state in reversed(range(full + 1)):
        for k in range(n):
            if not state >> k & 1:
                leave[state] += leave[state | 1 << k]
    return [(state, k, reach[state] * leave[state | 1 << k]) for state in range(full + 1) for k in range(n) if not state >> k & 1]


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str, groups: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every place of every order.

    ``rows`` has one row per document, with a boolean column named after each filter
    that says whether the document fails it, and boolean columns ``groups`` of
    documents whose loss is counted separately; nulls count as false. The result has
    one row per value of ``part``, order and step: ``filter_order`` (the names, joined), ``step`` (from 1), the
    counts ``kept`` after the step, ``removed`` in it, ``redundant`` (failing the
    filter, but removed earlier), ``unique_fails`` (failing no other filter),
    ``<group>_lost``, and ``shapley`` (removed by the filter, summed over all orders).
    Without rows there are no parts and the result is empty.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    failed = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << k) for k, name in enumerate(filters)), F.lit(0))
    sizes = [F.count("*").alias("n"), *(F.count_if(name).alias(f"n_{name}") for name in groups)]
    counts = rows.select(F.col(part).alias("part"), failed.alias("failed"), *groups).groupBy("part", "failed").agg(*sizes)

    steps = F.array(*(F.struct(F.lit(state).alias("before"), F.lit(k).alias("filter"), F.lit(1 << k).alias("bit"), F.lit(orders).alias("orders")) for state, k, orders in order_steps(len(filters))))
    taken = counts.withColumn("s", F.explode(steps)).select("*", "s.*")
    fails, earlier = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(when: Column, of: str = "n") -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(F.lit(0).cast("long")))

    taken = taken.groupBy("part", "before", "filter", "orders").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), *(total(fails & ~earlier, f"n_{name}").alias(f"{name}_lost") for name in groups))
    shares = taken.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))

    places = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, k in enumerate(order, 1):
            places.append((before, k, "".join(filters[i] for i in order), step))
            before |= 1 << k
    # One row per order and step, at most MOST_FILTERS * MOST_FILTERS!.
    places = rows.sparkSession.createDataFrame(places, "before int, filter int, filter_order string, step int")
    found = taken.join(shares.withColumnRenamed("part", "share_part"), F.col("part").eqNullSafe(F.col("share_part")) & (taken["filter"] == shares["filter"])).drop(shares["filter"])
    return found.join(F.broadcast(places), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in groups), "shapley")


def text_checks(text: bytes) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repetitive, shouting, or holds symbols."""
    words = text.split()
    n_chars = len(text.translate(None, CONTINUATION))
    n_capitals = len(text) - len(text.translate(None, CAPITALS))
    return len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * n_capitals > 10 * n_chars, len(text) > len(text.translate(None, SYMBOLS))


def checked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the failed checks A to D of every document, and E: its text stands under a smaller id.

    A null text counts as an empty one, a null ``lang`` as the empty string. Rows that
    repeat an id and its text count one by one; none of them is a copy of the other. A
    row without an id is no copy and makes none. Texts are read once; only ids, digests and
    checks are stored and shuffled. Copies are told by joining on the id, so a text
    that makes up much of the corpus burdens no single task.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")

    def check(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [(hashlib.sha256(text).digest(), *text_checks(text)) for text in texts(part)]
            if found:
                digests, *checks = zip(*found)
                yield pa.record_batch([part.column("doc_id"), part.column("lang"), pa.array(digests), *map(pa.array, checks)], ["doc_id", "lang", "digest", *"ABCD"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    checks = checkpointed(docs.mapInArrow(check, f"doc_id {kind}, lang string, digest binary, A boolean, B boolean, C boolean, D boolean"))
    first = checks.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return checks.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "lang", *"ABCD", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters overlap in each language, and how many good and toxic documents each order loses where."""
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = checked_documents(read_table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    return audit_filters(docs, "ABCDE", "lang", ["good", "toxic"])
