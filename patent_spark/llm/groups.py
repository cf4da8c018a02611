"""Joining rows to a table of their groups when a few groups hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The largest groups, which are broadcast. Any other group holds at most one row in LARGEST + 1.
LARGEST = 1000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """Left join of ``rows`` with ``groups`` (one row per non-null ``key``) that no single group can slow down.

    ``size`` names the column of ``groups`` with the number of rows. The ``LARGEST``
    groups are broadcast; their rows are then dealt out by the column ``spread`` in the
    join with all others, so no task receives a large group. The columns of ``groups``
    besides ``key`` are added, null for rows without a group.
    """
    values = [name for name in groups.columns if name != key]
    large = groups.orderBy(F.desc(size), key).limit(LARGEST).select(F.col(key).alias("_large"), F.struct(*values).alias("_of_large"))
    small = groups.select(F.col(key).alias("_small"), F.struct(*values).alias("_of_small"))
    still_open = F.col("_large").isNull() & F.col(key).isNotNull()
    dealt = F.when(still_open, F.col(key)).otherwise(F.xxhash64(spread).cast(rows.schema[key].dataType))
    found = rows.join(F.broadcast(large), F.col(key) == F.col("_large"), "left").withColumns({"_open": still_open, "_dealt": dealt})
    found = found.join(small, F.col("_dealt") == F.col("_small"), "left").withColumn("_group", F.when(F.col("_open"), F.col("_of_small")).otherwise(F.col("_of_large")))
    return found.select(*(rows[name] for name in rows.columns), *(F.col(f"_group.{name}").alias(name) for name in values))
