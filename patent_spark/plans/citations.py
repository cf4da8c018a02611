"""Citations between patents: influence against patents of the same class and year, and how widely it spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_spark.plans.cohorts import main_classes
from patent_spark.sources.tables import checkpointed, read_table

FIVE_YEARS = 1826  # days


def _spread(counts: DataFrame, key: str, name: str) -> DataFrame:
    """One minus the sum of squared class shares per ``key``; ``counts`` has ``key``, ``_class`` and ``n``."""
    shares = counts.filter("_class IS NOT NULL").groupBy(key, "_class").agg(F.sum("n").cast("double").alias("n"))
    return shares.groupBy(F.col(key).alias("patent_id")).agg((1 - F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), F.lit(2))).alias(name))


def citation_impact(spark: SparkSession, data_dir: str, window_days: int = FIVE_YEARS) -> DataFrame:
    """Per patent: citations within ``window_days`` of grant, against the mean of its class and year, and the spread over classes.

    ``generality`` is the spread of the patents that cite it, ``originality`` that of
    the patents it cites. Citing patents are counted by class and grant date before they
    meet the cited patent, so one that is cited from everywhere brings a bounded number of rows.
    """
    grants = read_table(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), F.col("date").alias("granted"))
    patents = checkpointed(grants.join(main_classes(read_table(spark, data_dir, "cpc_current")), "patent_id", "left"))
    side = lambda key, **names: patents.select(F.col("patent_id").alias(key), *[F.col(old).alias(new) for new, old in names.items()])
    pairs = read_table(spark, data_dir, "patent_citation").select("patent_id", "citation_id").filter("patent_id != citation_id").distinct()
    citing = pairs.join(side("patent_id", _class="main_class", _on="granted"), "patent_id")
    received = citing.groupBy("citation_id", "_class", "_on").agg(F.count(F.lit(1)).alias("n"))
    received = checkpointed(received.join(side("citation_id", _granted="granted"), "citation_id"))
    age = F.datediff("_on", "_granted")
    early = received.filter((age >= 0) & (age <= window_days)).groupBy(F.col("citation_id").alias("patent_id")).agg(F.sum("n").alias("cites_5y"))
    made = pairs.join(patents.select("patent_id"), "patent_id", "left_semi").join(side("citation_id", _class="main_class"), "citation_id").groupBy(
        "patent_id", "_class").agg(F.count(F.lit(1)).alias("n"))
    rows = patents.join(early, "patent_id", "left").withColumns({"year": F.year("granted"), "cites_5y": F.coalesce("cites_5y", F.lit(0))})
    means = rows.filter("main_class IS NOT NULL").groupBy("main_class", "year").agg(F.avg("cites_5y").alias("class_year_mean"))
    last = patents.agg(F.max("granted").alias("_last"))
    return (rows.join(means, ["main_class", "year"], "left").join(_spread(received, "citation_id", "generality"), "patent_id", "left")
            .join(_spread(made, "patent_id", "originality"), "patent_id", "left").withColumn("_last", last.scalar()).select(
                "patent_id", "main_class", "year", "cites_5y", (F.datediff("_last", "granted") >= window_days).alias("complete"), "class_year_mean",
                F.try_divide("cites_5y", "class_year_mean").alias("relative_impact"), "generality", "originality"))


CITATION_IMPACT_SQL = """
WITH main AS (SELECT patent_id, arg_min(group_id, uuid) AS main_class FROM cpc_current WHERE sequence = 0 GROUP BY 1),
p AS (SELECT id, date, year(date) AS year, main_class FROM patent LEFT JOIN main ON patent_id = id),
c AS (SELECT DISTINCT a.id AS citing, a.date AS citing_date, a.main_class AS citing_class, b.id AS cited, b.date AS cited_date, b.main_class AS cited_class
      FROM patent_citation x JOIN p a ON a.id = x.patent_id JOIN p b ON b.id = x.citation_id WHERE a.id <> b.id),
n AS (SELECT p.*, (SELECT count(*) FROM c WHERE cited = p.id AND citing_date - cited_date BETWEEN 0 AND 1826) AS cites_5y FROM p),
m AS (SELECT *, CASE WHEN main_class IS NOT NULL THEN avg(cites_5y) OVER (PARTITION BY main_class, year) END AS class_year_mean FROM n),
g AS (SELECT cited AS id, 1 - sum(k * k) / sum(k) ** 2 AS generality FROM (SELECT cited, citing_class, count(*)::DOUBLE AS k FROM c WHERE citing_class IS NOT NULL GROUP BY ALL) GROUP BY 1),
o AS (SELECT citing AS id, 1 - sum(k * k) / sum(k) ** 2 AS originality FROM (SELECT citing, cited_class, count(*)::DOUBLE AS k FROM c WHERE cited_class IS NOT NULL GROUP BY ALL) GROUP BY 1)
SELECT m.id AS patent_id, main_class, year::INTEGER AS year, cites_5y, (SELECT max(date) FROM patent) - date >= 1826 AS complete, class_year_mean,
       cites_5y / nullif(class_year_mean, 0) AS relative_impact, generality, originality
FROM m LEFT JOIN g USING (id) LEFT JOIN o USING (id)
"""
