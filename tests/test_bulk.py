import os
import tempfile

from pyspark.sql import functions as F

from conftest import duck
from patent_spark.plans import bulk as jobs
from patent_spark.sources import bulk


def test_partitioned_round_trip_and_modes(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(root, "cpc")
    src = spark.read.parquet(os.path.join(odd_dir, "cpc_current.parquet"))
    back = jobs.bulk_table_partitioned_write(spark, odd_dir, output=path)
    assert dict(back.dtypes)["part_key"] == "string"
    want = src.withColumn("part_key", F.substring("patent_id", 1, 2))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    # ignore mode leaves an existing dataset as it is
    small = src.limit(3)
    kept = bulk.write_partitioned(small, path, {"part_key": bulk.prefix_key("patent_id")}, mode="ignore")
    assert kept.count() == src.count()
    replaced = bulk.write_partitioned(small, path, {"part_key": bulk.prefix_key("patent_id")}, mode="overwrite")
    assert replaced.count() == 3


def test_leading_zero_key_stays_text(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("01x", 1), ("10y", 2)], "id string, v int")
    back = bulk.write_partitioned(df, os.path.join(root, "t"), {"k": bulk.prefix_key("id")}, mode="overwrite")
    assert sorted(r.k for r in back.collect()) == ["01", "10"]


def test_profile_matches_exact_counts(spark, odd_dir):
    prof = {r.column_name: r for r in jobs.partition_key_profile(spark, odd_dir).collect()}
    con = duck(odd_dir)
    cols = [r[0] for r in con.execute("DESCRIBE patent").fetchall()]
    for i, c in enumerate(cols):
        n, z = con.execute(f'SELECT count(DISTINCT "{c}"), max(("{c}" IS NULL)::INT) FROM patent').fetchone()
        assert prof[c].n_distinct == n + (z or 0)
        assert prof[c].position == i + 1
    assert sum(1 for r in prof.values() if r.chosen) == 1


def test_approx_profile_close(spark, mid_dir):
    con = duck(mid_dir)
    for r in jobs.approx_column_profile(spark, mid_dir).collect():
        n = con.execute(f'SELECT count(DISTINCT "{r.column_name}") FROM cpc_current').fetchone()[0]
        assert abs(r.approx_distinct - n) <= max(0.05 * n, 0 if n < 100 else 1), (r, n)


def test_large_key_is_written_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    rows = spark.range(0, 200_000, 1, 8).select(F.concat(F.lit("10"), F.sha2(F.col("id").cast("string"), 256)).alias("id"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        back = bulk.write_partitioned(rows, path, {"k": bulk.prefix_key("id")}, mode="overwrite")
    finally:
        spark.conf.unset(size)
    assert back.count() == 200_000
    assert len([name for name in os.listdir(os.path.join(path, "k=10")) if name.endswith(".parquet")]) > 1


def test_approx_profile_counts_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("a",)], "v string")
    assert bulk.approx_profile(df).first().approx_distinct == 3
