"""Reading the landed Parquet tables and managing job output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Table names of the landed patent data set, one Parquet file or folder each.
TABLES = (
    "patent",
    "inventor",
    "patent_inventor",
    "rawassignee",
    "geo_location",
    "cpc_current",
    "wipo",
    "patent_citation",
    "exam_record",
    "office_action",
    "search_hit",
    "name_score",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output and streaming progress.

    Uses the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context). When neither is set and Spark runs in local mode, a
    fresh folder under the system temp directory is created and registered
    as the checkpoint folder; on a cluster a missing setting is an error,
    since executors need a shared path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="patent-spark-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh, unique output folder path named after ``name``.

    Every run gets its own folder, so reruns never overwrite or delete
    earlier output.
    """
    root = (base or work_root(spark)).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and open it there: for wide rows whose later readers each need few columns."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For intermediates that a job uses several times: the rows are computed
    once (cached while the checkpoint is written to the session's
    checkpoint folder) and later uses read the checkpoint files, so neither
    a second use nor a lost executor recomputes the inputs. The checkpoint
    keeps the session's shuffle partitioning, so the CPU-heavy steps that
    read it keep their parallelism.
    """
    work_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
