"""Landed files: examination bundles, office actions, documents, saved results, and exports.

Each reader returns a DataFrame with a declared schema. Bundles and
compressed documents cannot be split, so each file is one task; Spark splits
the work across files.
"""

from __future__ import annotations

import lzma

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patent_spark.sources.bundles import JsonArraySource
from patent_spark.sources.office_actions import ingest_actions


def read_exam_records(spark: SparkSession, path: str, record_schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` from bundle files holding ``{"PatentData": [...]}`` or a bare array.

    Records are read one by one, so a bundle may be of any size, and a bundle that was cut
    off gives its whole records. Files that are no bundle or end within a record are
    listed in ``rejects`` with the ``problem``, to be fetched again. Records carry ``source_file`` (the file
    name) and ``retrieved_at`` (the file's modification time).
    """
    spark.dataSource.register(JsonArraySource)
    rows = spark.read.format("json_array").option("key", "PatentData").load(path)
    records = rows.filter(F.col("record").isNotNull()).select(F.from_json("record", record_schema).alias("_x"), "source_file", "retrieved_at")
    return records.select("_x.*", "source_file", "retrieved_at"), rows.filter(F.col("problem").isNotNull()).select("path", "source_file", "problem")


def read_office_actions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Office actions from JSON files (one array or object per file), unwrapped and de-duplicated."""
    return ingest_actions(spark.read.schema(schema).option("multiLine", True).json(path))


def _decompress(batches):
    for pdf in batches:
        texts = [lzma.decompress(b).decode("utf-8") if p.endswith(".xz") else bytes(b).decode("utf-8")
                 for p, b in zip(pdf["path"], pdf["content"])]
        yield pd.DataFrame({"path": pdf["path"], "text": texts})


def read_documents(spark: SparkSession, path: str, schema: T.StructType | str, lines: bool = False) -> DataFrame:
    """Fetched documents, one JSON object per file (with ``lines``, one per line), plain or xz-compressed, with a numeric ``score``.

    Spark reads neither xz nor single-object files natively in one pass, so
    file bytes are read with the ``binaryFile`` source and decompressed per
    batch on the executors; the JSON is then parsed by Spark.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    texts = files.mapInPandas(_decompress, "path string, text string")
    if lines:
        texts = texts.select("path", F.explode(F.split("text", "\n")).alias("text")).filter(F.trim("text") != "")
    docs = texts.select(F.from_json("text", schema).alias("_d"), "path").select("_d.*", "path")
    if "score" in docs.columns:
        docs = docs.withColumn("score", F.col("score").cast("double"))
    return docs


def read_results(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Saved search results from CSV with a header: quoted fields may span lines, ``NA`` is NULL."""
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("nullValue", "NA"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def export(df: DataFrame, path: str, fmt: str = "csv", by: str | None = None, compression: str = "gzip",
           mode: str = "errorifexists") -> None:
    """Save rows as CSV (header, ``NA`` for NULL) or JSON lines, one folder per value of ``by``.

    By default an existing folder is an error; pass ``mode="overwrite"`` to replace it.
    """
    writer = df.write.mode(mode).option("compression", compression)
    if by:
        writer = writer.partitionBy(by)
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NA").option("escape", '"').csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported export format {fmt}")
