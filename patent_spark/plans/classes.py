"""Jobs over class assignments: matrices, memberships and group contrasts.

Each job takes a Spark session and the folder of landed Parquet tables and
returns a lazy DataFrame. Group ``b`` holds patents with at least one
female-flagged inventor (``male_flag`` 0), group ``a`` the other patents
with links; unknown flags count as not flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patent_spark.operators import classes as cls
from patent_spark.operators import cohorts, contrast
from patent_spark.operators.stats import guarded_corr
from patent_spark.sources.tables import read_table


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.flagged_groups(read_table(spark, data_dir, "patent_inventor"),
                                  read_table(spark, data_dir, "inventor"))


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wipo").select("patent_id", F.col("field_id").alias("class_id"))


def flagged_team_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology fields over-represented on patents with a female-flagged inventor.

    Each patent counts once per distinct field; shares divide by the group's
    total over all fields.
    """
    rows = _fields(spark, data_dir).join(_groups(spark, data_dir), "patent_id", "left")
    out = contrast.share_contrast(rows, "class_id", "grp", "a", "b", distinct="patent_id")
    return out.select("class_id", "n_a", "n_b", "pct_a", "pct_b", "difference")


FLAGGED_TEAM_CLASS_CONTRAST_SQL = """
WITH links AS (SELECT DISTINCT patent_id, inventor_id FROM patent_inventor),
grp AS (
  SELECT l.patent_id,
         CASE WHEN bool_or(coalesce(i.male_flag = 0, false)) THEN 'b' ELSE 'a' END AS grp
  FROM links l LEFT JOIN inventor i ON i.id = l.inventor_id GROUP BY l.patent_id),
cells AS (
  SELECT w.field_id AS class_id,
         count(DISTINCT CASE WHEN g.grp = 'a' THEN w.patent_id END) AS n_a,
         count(DISTINCT CASE WHEN g.grp = 'b' THEN w.patent_id END) AS n_b
  FROM wipo w LEFT JOIN grp g ON g.patent_id = w.patent_id GROUP BY w.field_id)
SELECT class_id, n_a, n_b,
       100.0 * n_a / sum(n_a) OVER () AS pct_a,
       100.0 * n_b / sum(n_b) OVER () AS pct_b,
       100.0 * n_b / sum(n_b) OVER () - 100.0 * n_a / sum(n_a) OVER () AS difference
FROM cells
"""


def team_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patent: linked inventors, how many carry the female flag, and whether any does."""
    return cohorts.team_flags(read_table(spark, data_dir, "patent_inventor"),
                              read_table(spark, data_dir, "inventor"), F.col("male_flag") == 0)


TEAM_FLAG_COUNTS_SQL = """
WITH links AS (SELECT DISTINCT patent_id, inventor_id FROM patent_inventor)
SELECT l.patent_id, count(*) AS n_inventors,
       count(*) FILTER (WHERE i.male_flag = 0) AS n_flagged,
       count(*) FILTER (WHERE i.male_flag = 0) > 0 AS any_flagged
FROM links l LEFT JOIN inventor i ON i.id = l.inventor_id GROUP BY l.patent_id
"""


def class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patent-by-CPC-group matrix as triplets; a cell holds the sum of ``sequence + 1``."""
    return cls.class_matrix(read_table(spark, data_dir, "cpc_current"), "patent_id", scheme="cpc")


CLASS_MATRIX_SQL = """
SELECT patent_id, group_id AS class_id, sum(CAST(sequence AS BIGINT) + 1) AS value
FROM cpc_current GROUP BY patent_id, group_id
"""


def class_matrix_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse row form of the patent-by-CPC-group matrix, classes indexed in sorted order."""
    return cls.matrix_to_vectors(class_matrix(spark, data_dir), "patent_id")


CLASS_MATRIX_VECTORS_SQL = r"""
WITH t AS (SELECT patent_id, group_id AS class_id, sum(CAST(sequence AS BIGINT) + 1) AS value FROM cpc_current GROUP BY 1, 2),
ix AS (SELECT class_id, (row_number() OVER (ORDER BY class_id COLLATE "C") - 1)::INTEGER AS idx,
              count(*) OVER ()::INTEGER AS n_classes FROM (SELECT DISTINCT class_id FROM t))
SELECT patent_id, max(n_classes) AS n_classes, list(idx ORDER BY idx) AS indices, list(value ORDER BY idx) AS "values"
FROM t JOIN ix USING (class_id) GROUP BY 1
"""


def class_membership(spark: SparkSession, data_dir: str, a: str = "6", b: str = "16",
                     exclusive: bool = False) -> DataFrame:
    """Patents in technology field ``a``, ``b`` or both."""
    return cls.class_membership(read_table(spark, data_dir, "wipo"), a, b, exclusive=exclusive).select(
        "patent_id", "in_a", "in_b", "membership")


CLASS_MEMBERSHIP_SQL = """
SELECT patent_id, bool_or(field_id = '6') AS in_a, bool_or(field_id = '16') AS in_b,
       CASE WHEN bool_or(field_id = '6') AND bool_or(field_id = '16') THEN 'both'
            WHEN bool_or(field_id = '6') THEN 'a' ELSE 'b' END AS membership
FROM wipo WHERE field_id IN ('6', '16') GROUP BY patent_id
"""


def class_set_overlap(spark: SparkSession, data_dir: str, a: str = "6", b: str = "16") -> DataFrame:
    """Patents carrying both of two fields, or only one of them."""
    return cls.set_overlap(read_table(spark, data_dir, "wipo"), a, b)


CLASS_SET_OVERLAP_SQL = r"""
SELECT patent_id, CASE WHEN bool_or(field_id = '6') AND bool_or(field_id = '16') THEN 'both'
                       WHEN bool_or(field_id = '6') THEN 'only_a' ELSE 'only_b' END AS side
FROM wipo WHERE field_id IN ('6', '16') GROUP BY patent_id
"""


def class_prevalence_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each group's patents carrying each field; the group size is the denominator."""
    out = contrast.prevalence_contrast(_groups(spark, data_dir), _fields(spark, data_dir),
                                       "patent_id", "grp", "class_id", "a", "b")
    return out.select("class_id", "n_a", "n_b", "pct_a", "pct_b", "difference")


CLASS_PREVALENCE_CONTRAST_SQL = """
WITH links AS (SELECT DISTINCT patent_id, inventor_id FROM patent_inventor),
grp AS (
  SELECT l.patent_id,
         CASE WHEN bool_or(coalesce(i.male_flag = 0, false)) THEN 'b' ELSE 'a' END AS grp
  FROM links l LEFT JOIN inventor i ON i.id = l.inventor_id GROUP BY l.patent_id),
sizes AS (SELECT count(*) FILTER (WHERE grp = 'a') AS size_a, count(*) FILTER (WHERE grp = 'b') AS size_b FROM grp),
cells AS (
  SELECT w.field_id AS class_id,
         count(DISTINCT CASE WHEN g.grp = 'a' THEN w.patent_id END) AS n_a,
         count(DISTINCT CASE WHEN g.grp = 'b' THEN w.patent_id END) AS n_b
  FROM wipo w JOIN grp g ON g.patent_id = w.patent_id GROUP BY w.field_id)
SELECT class_id, n_a, n_b,
       coalesce(100.0 * n_a / nullif(size_a, 0), 0) AS pct_a,
       coalesce(100.0 * n_b / nullif(size_b, 0), 0) AS pct_b,
       coalesce(100.0 * n_b / nullif(size_b, 0), 0) - coalesce(100.0 * n_a / nullif(size_a, 0), 0) AS difference
FROM cells, sizes
"""


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field by group contingency as column percents."""
    rows = _fields(spark, data_dir).join(_groups(spark, data_dir), "patent_id", "inner")
    out = contrast.crosstab_percent(rows, "class_id", "grp", "column", distinct="patent_id")
    return out.select("class_id", "grp", "n", "pct")


CROSSTAB_PERCENT_SQL = r"""
WITH links AS (SELECT DISTINCT patent_id, inventor_id FROM patent_inventor),
grp AS (SELECT l.patent_id, CASE WHEN bool_or(coalesce(i.male_flag = 0, false)) THEN 'b' ELSE 'a' END AS grp
        FROM links l LEFT JOIN inventor i ON i.id = l.inventor_id GROUP BY l.patent_id),
cells AS (SELECT w.field_id AS class_id, g.grp, count(DISTINCT w.patent_id) AS n
          FROM wipo w JOIN grp g ON g.patent_id = w.patent_id GROUP BY 1, 2)
SELECT class_id, grp, n, 100.0 * n / sum(n) OVER (PARTITION BY grp) AS pct FROM cells
"""


def _group_b_years(spark: SparkSession, data_dir: str) -> DataFrame:
    patents = read_table(spark, data_dir, "patent").select(F.col("id").alias("patent_id"),
                                                            F.year("date").alias("year"))
    b = _groups(spark, data_dir).filter(F.col("grp") == "b").select("patent_id")
    return patents.join(b, "patent_id", "inner").filter(F.col("year").isNotNull())


def class_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share of each field among flagged-team patents on a full year-by-field grid.

    The grid years are the grant years with a flagged-team patent (with or
    without a field); the fields are those carried by any such patent.
    """
    pats = _group_b_years(spark, data_dir)
    rows = pats.join(_fields(spark, data_dir), "patent_id", "left")
    out = contrast.share_by_period(rows, "year", "class_id", "patent_id")
    return out.filter(F.col("class_id").isNotNull()).select("year", "class_id", "n", "pct")


CLASS_SHARE_BY_YEAR_SQL = r"""
WITH links AS (SELECT DISTINCT patent_id, inventor_id FROM patent_inventor),
b AS (SELECT l.patent_id FROM links l LEFT JOIN inventor i ON i.id = l.inventor_id
      GROUP BY l.patent_id HAVING bool_or(coalesce(i.male_flag = 0, false))),
bp AS (SELECT p.id AS patent_id, year(p.date) AS year FROM patent p JOIN b ON b.patent_id = p.id WHERE p.date IS NOT NULL),
years AS (SELECT DISTINCT year FROM bp),
fields AS (SELECT DISTINCT w.field_id AS class_id FROM wipo w JOIN bp USING (patent_id)),
cells AS (SELECT bp.year, w.field_id AS class_id, count(DISTINCT bp.patent_id) AS n FROM bp JOIN wipo w USING (patent_id) GROUP BY 1, 2),
grid AS (SELECT y.year, f.class_id, coalesce(c.n, 0) AS n FROM years y, fields f
         LEFT JOIN cells c ON c.year = y.year AND c.class_id = f.class_id)
SELECT year, class_id, n, 100.0 * n / sum(n) OVER (PARTITION BY year) AS pct FROM grid
"""


def class_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each field's yearly share with time (linear) and with the cubed year index."""
    shares = class_share_by_year(spark, data_dir)
    s = shares.withColumn("_i", F.dense_rank().over(Window.orderBy("year")))  # one row per field and year
    cube = F.pow(F.col("_i").cast("double"), 3)
    return s.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        guarded_corr(F.col("pct"), F.col("year").cast("double")).alias("r_linear"),
        F.when(F.min("pct") > 0, guarded_corr(F.col("pct"), cube)).alias("r_cubic"),
    )


CLASS_TREND_SCORES_SQL = CLASS_SHARE_BY_YEAR_SQL.replace("SELECT year, class_id, n, 100.0 * n / sum(n) OVER (PARTITION BY year) AS pct FROM grid",
                                   ", sh AS (SELECT year, class_id, n, 100.0 * n / sum(n) OVER (PARTITION BY year) AS pct FROM grid)", 1) + """
, ix AS (SELECT year, row_number() OVER (ORDER BY year) AS i FROM years),
s AS (SELECT sh.*, power(ix.i, 3)::DOUBLE AS c FROM sh JOIN ix USING (year))
SELECT class_id, count(*) AS n_years,
       CASE WHEN stddev_samp(pct) > 0 AND stddev_samp(year) > 0 THEN covar_samp(pct, year) / (stddev_samp(pct) * stddev_samp(year)) END AS r_linear,
       CASE WHEN min(pct) > 0 AND stddev_samp(pct) > 0 THEN covar_samp(pct, c) / (stddev_samp(pct) * stddev_samp(c)) END AS r_cubic
FROM s GROUP BY 1
"""


def class_extremes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` fields most over- and under-represented on flagged teams."""
    c = flagged_team_class_contrast(spark, data_dir).select("class_id", "difference")
    rank = lambda end, order: F.struct(F.lit(end).alias("end"), F.row_number().over(Window.orderBy(order, "class_id")).alias("rank"))
    ranked = c.withColumn("_r", F.array(rank("top", F.desc("difference")), rank("bottom", F.asc("difference"))))
    return ranked.select(F.explode("_r").alias("_r"), "class_id", "difference").select("_r.*", "class_id", "difference").filter(F.col("rank") <= k)



CLASS_EXTREMES_SQL = FLAGGED_TEAM_CLASS_CONTRAST_SQL.replace("SELECT class_id, n_a, n_b,", ", c2 AS (SELECT class_id, n_a, n_b,", 1) + """)
SELECT 'top' AS "end", row_number() OVER (ORDER BY difference DESC, class_id)::INTEGER AS rank, class_id, difference FROM c2
QUALIFY rank <= 20
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY difference ASC, class_id)::INTEGER AS rank, class_id, difference FROM c2
QUALIFY rank <= 20
"""