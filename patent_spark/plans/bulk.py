"""Jobs that land bulk tables and profile them for partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_spark.sources import bulk
from patent_spark.sources.tables import new_output_dir, read_table


def bulk_table_partitioned_write(spark: SparkSession, data_dir: str, output: str | None = None,
                                 mode: str = "ignore") -> DataFrame:
    """Land the CPC assignment table partitioned by the first two characters of the patent id.

    Returns the dataset as reopened with its declared schema (``part_key``
    stays text). In ``ignore`` mode an existing dataset at ``output`` is left
    unchanged; ``overwrite`` replaces it.
    """
    path = output or new_output_dir(spark, "cpc_current_by_prefix")
    return bulk.write_partitioned(read_table(spark, data_dir, "cpc_current"), path,
                                  {"part_key": bulk.prefix_key("patent_id", 2)}, mode=mode)


def partition_key_profile(spark: SparkSession, data_dir: str, target: int = 20) -> DataFrame:
    """Distinct counts of every patent column and the column nearest ``target`` as default key."""
    return bulk.distinct_profile(read_table(spark, data_dir, "patent"), target).select(
        "column_name", "position", "n_distinct", "distance", "chosen")


# Columns of the landed patent table, in table order.
PATENT_COLUMNS = ('id', 'type', 'number', 'country', 'date', 'filing_date', 'title', 'abstract', 'kind', 'num_claims', 'filename', 'withdrawn')

PARTITION_KEY_PROFILE_SQL = """
WITH p AS (
  SELECT 'id' AS column_name, 1 AS position, count(DISTINCT "id") + coalesce(max(("id" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'type' AS column_name, 2 AS position, count(DISTINCT "type") + coalesce(max(("type" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'number' AS column_name, 3 AS position, count(DISTINCT "number") + coalesce(max(("number" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'country' AS column_name, 4 AS position, count(DISTINCT "country") + coalesce(max(("country" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'date' AS column_name, 5 AS position, count(DISTINCT "date") + coalesce(max(("date" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'filing_date' AS column_name, 6 AS position, count(DISTINCT "filing_date") + coalesce(max(("filing_date" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'title' AS column_name, 7 AS position, count(DISTINCT "title") + coalesce(max(("title" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'abstract' AS column_name, 8 AS position, count(DISTINCT "abstract") + coalesce(max(("abstract" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'kind' AS column_name, 9 AS position, count(DISTINCT "kind") + coalesce(max(("kind" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'num_claims' AS column_name, 10 AS position, count(DISTINCT "num_claims") + coalesce(max(("num_claims" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'filename' AS column_name, 11 AS position, count(DISTINCT "filename") + coalesce(max(("filename" IS NULL)::INT), 0) AS n_distinct FROM patent
  UNION ALL SELECT 'withdrawn' AS column_name, 12 AS position, count(DISTINCT "withdrawn") + coalesce(max(("withdrawn" IS NULL)::INT), 0) AS n_distinct FROM patent),
d AS (SELECT *, abs(n_distinct - 20) AS distance FROM p)
SELECT column_name, position, n_distinct, distance,
       row_number() OVER (ORDER BY distance, position) = 1 AS chosen FROM d
"""


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts and null flags of every column of the CPC assignment table."""
    return bulk.approx_profile(read_table(spark, data_dir, "cpc_current"))


def load_release(spark: SparkSession, folder: str, schemas: dict[str, T.StructType | str], output: str | None = None) -> dict[str, DataFrame]:
    """Load ``<folder>/<table>.tsv`` of every declared table into datasets under ``output`` and open them."""
    output = output or new_output_dir(spark, "release")
    return {name: bulk.read_bulk_table(spark, f"{folder}/{name}.tsv", schema, f"{output}/{name}") for name, schema in schemas.items()}


def release_report(tables: dict[str, DataFrame]) -> DataFrame:
    """What a loaded release holds: one row per table with rows, null values, texts over several lines, repeated rows and broken links.

    ``n_unlinked`` counts rows whose ``patent_id`` is no ``id`` of the table ``patent``;
    it is null for tables without that column. Equal rows are counted together first, so each table is shuffled once.
    """
    known = tables["patent"].select(F.col("id").alias("_id")).distinct()
    reports = []
    for name, df in tables.items():
        texts = [field.name for field in df.schema if field.dataType == T.StringType()]
        nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
        multiline = F.coalesce(F.greatest(F.lit(False), *(F.col(c).rlike(r"[\n\r]") for c in texts)), F.lit(False))
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        unlinked = F.lit(None)
        if "patent_id" in df.columns:
            rows = rows.join(known, F.col("patent_id") == F.col("_id"), "left")
            unlinked = F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0))
        count = lambda x: F.coalesce(F.sum(x * F.col("_n")), F.lit(0)).cast("bigint")
        reports.append(rows.agg(count(F.lit(1)).alias("n_rows"), count(nulls).alias("n_nulls"), count(multiline.cast("int")).alias("n_multiline"),
                                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n_repeated"), unlinked.cast("bigint").alias("n_unlinked"))
                       .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
