"""Bulk tables: reading delimited dumps, partitioned landing and partition-key profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_spark.sources.quoted import read_quoted_records
from patent_spark.sources.tables import new_output_dir


def read_bulk_table(spark: SparkSession, path: str, schema: T.StructType | str, output: str | None = None,
                    backslash_escapes: bool = False) -> DataFrame:
    """Load tab-separated files with a header line into a dataset at ``output`` and open it.

    ``schema`` declares all columns in the order of the files (every id is text).
    Fields may be quoted, and quoted fields may hold tabs, line breaks and doubled
    quotes; with ``backslash_escapes`` a backslash escapes quotes instead, as in some of the
    published dumps. An empty field is NULL, an empty quoted one the empty text, and white space
    is kept. One file is read by as many tasks as its size asks for. Without ``output`` a
    new folder in the session's shared folder is used.
    """
    records, lines = read_quoted_records(spark, path, backslash_escapes)
    options = {"sep": "\t", "quote": '"', "escape": "\\" if backslash_escapes else '"', "multiLine": "true", "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
               # What the parser calls an unquoted empty field; no text consists of this character, so empty texts stay apart.
               "nullValue": "\x00", "emptyValue": ""}
    kind = schema if isinstance(schema, str) else ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    output = output or new_output_dir(spark, "bulk-table")
    records.select(F.from_csv("text", F.lit(kind), options).alias("r")).select("r.*").write.parquet(output)
    lines.unpersist()
    return spark.read.parquet(output)


def prefix_key(column: str, length: int = 2) -> Column:
    """The first ``length`` characters of a column, exactly as stored (the default partition key)."""
    return F.substring(F.col(column), 1, length)


def write_partitioned(df: DataFrame, path: str, keys: dict[str, Column], mode: str = "ignore",
                      fmt: str = "parquet") -> DataFrame:
    """Write ``df`` partitioned by derived keys and reopen it with the declared schema.

    ``keys`` maps a partition column name to its expression. The data is
    rebalanced by the keys first: each task writes few partition folders,
    and Spark splits a large key over several tasks. ``mode`` is ``ignore`` (an existing dataset is left as it is)
    or ``overwrite``. Partition values come back as text, keeping leading
    zeros, because the reopened dataset uses the written schema.
    """
    if mode not in ("ignore", "overwrite", "error", "errorifexists", "append"):
        raise ValueError(f"unsupported mode {mode}")
    out = df.withColumns(keys)
    out.hint("rebalance", *[F.col(k) for k in keys]).write.mode(mode).partitionBy(*keys).format(fmt).save(path)
    return df.sparkSession.read.schema(out.schema).format(fmt).load(path)


def distinct_profile(df: DataFrame, target: int = 20) -> DataFrame:
    """Exact distinct counts of every column (NULL counting as one more value) and the key choice.

    One row per column in table order: ``n_distinct``, ``distance`` to
    ``target`` and ``chosen`` on the nearest column (earlier column on ties).
    All columns are counted in one aggregation pass.
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.count_distinct(F.col(c)).alias(f"d__{c}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"z__{c}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 (F.col(f"d__{c}") + F.coalesce(F.col(f"z__{c}"), F.lit(0))).cast("bigint").alias("n_distinct"))
        for i, c in enumerate(df.columns)
    ])
    long = wide.select(F.inline(rows)).withColumn("distance", F.abs(F.col("n_distinct") - target).cast("bigint"))
    best = F.row_number().over(Window.orderBy("distance", "position")) == 1
    return long.withColumn("chosen", best)


def approx_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct counts (HLL sketches) and exact null flags per column.

    One aggregation pass with a fixed-size sketch per column and task
    (``2^lg_config_k`` registers; relative standard error about
    ``1.04 / sqrt(2^lg_config_k)``, 0.8% at the default). Small
    cardinalities are counted exactly by the sketch's list mode. The sketch
    passes over empty strings, which are added as one value. NULLs are not
    counted.
    """
    aggs = []
    for c in df.columns:
        sketch = F.hll_sketch_agg(F.col(c).cast("string"), lg_config_k)
        has_empty = F.coalesce(F.max((F.col(c).cast("string") == "").cast("int")), F.lit(0))
        aggs.append((F.hll_sketch_estimate(sketch) + has_empty).alias(f"d__{c}"))
        aggs.append(F.max(F.col(c).isNull()).alias(f"z__{c}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"d__{c}").cast("bigint").alias("approx_distinct"),
                 F.coalesce(F.col(f"z__{c}"), F.lit(False)).alias("has_null"))
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.inline(rows))
