"""One identity for each organisation among differently spelled and unidentified assignees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_spark.functions.columns import trim_space
from patent_spark.operators.components import connected
from patent_spark.sources.tables import checkpointed, new_output_dir, read_table


def consolidate(assignees: DataFrame) -> DataFrame:
    """Add ``entity_id``, ``entity_name`` and ``n_patents`` to rows of ``uuid``, ``patent_id``, ``assignee_id`` and ``organization``.

    Rows are one entity when they share an id or a spelling (letters and digits
    only, in lower case), directly or through other rows. Ids and spellings are the
    nodes of a graph, linked once however many rows bear both, so its size is that of
    the distinct names and not of the table. A row with neither is an entity of its own.
    """
    has_id = F.coalesce(trim_space("assignee_id").isNotNull(), F.lit(False))
    spelling = F.regexp_replace(F.lower("organization"), r"[^\p{L}\p{Nd}]", "")
    by_id, by_name = F.when(has_id, F.concat(F.lit("id:"), "assignee_id")), F.when(spelling != "", F.concat(F.lit("name:"), spelling))
    rows = assignees.select("uuid", "patent_id", F.when(has_id, F.col("assignee_id")).alias("_id"), trim_space("organization").alias("_name"),
                            by_id.alias("a"), by_name.alias("b")).withColumn("_node", F.coalesce("a", "b", F.concat(F.lit("row:"), "uuid")))
    linked = connected(rows.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))
    nodes = rows.groupBy("_node").agg(F.min("_id").alias("_id"), F.min("uuid").alias("_uuid")).join(linked.withColumnRenamed("id", "_node"), "_node", "left")
    nodes = checkpointed(nodes.withColumn("root", F.coalesce("root", "_node")))
    roots = nodes.select("_node", "root")
    names = rows.filter("_name IS NOT NULL").groupBy("_node", "_name").agg(F.count(F.lit(1)).alias("n")).join(roots, "_node").groupBy("root", "_name").agg(F.sum("n").alias("n"))
    names = names.groupBy("root").agg(F.min_by("_name", F.struct(-F.col("n"), F.col("_name"))).alias("entity_name"))
    patents = rows.select("_node", "patent_id").distinct().join(roots, "_node").select("root", "patent_id").distinct().groupBy("root").agg(F.count("patent_id").alias("n_patents"))
    entities = nodes.groupBy("root").agg(F.coalesce(F.min("_id"), F.min("_uuid")).alias("entity_id")).join(names, "root", "left").join(patents, "root")
    return rows.select("uuid", "patent_id", "_node").join(roots.join(entities, "root"), "_node").select("uuid", "patent_id", "entity_id", "entity_name", "n_patents")


def organisation_consolidation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the consolidated assignee table and return it as read back."""
    path = output or new_output_dir(spark, "organisation_consolidation")
    consolidate(read_table(spark, data_dir, "rawassignee")).write.parquet(path)
    return spark.read.parquet(path)
