"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from patent_spark.sources.tables import checkpointed


def connected(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``root``.

    ``edges`` has columns ``a`` and ``b``. In turn, every node's larger
    neighbours and then its smaller ones are hung on the smallest, until
    nothing changes; the number of turns grows with the logarithm of the
    component's size. Each turn is checkpointed, so a lost executor costs one turn.
    """
    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = checkpointed(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select(F.col("b"), F.col("a")))
        low = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("low"))
        hung = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        links = checkpointed(hung.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                             .select("e.a", "e.b").filter("a != b").distinct())
        before, now = now, state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
