"""Jobs over inventors, assignees and places: the fact table, cohorts and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_spark.functions import columns as C
from patent_spark.operators import cohorts, contrast, stats
from patent_spark.operators.search import search_entities
from patent_spark.sources.tables import checkpointed, new_output_dir, read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def build_inventor_patent_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventor-by-patent fact table as a lazy plan (see :func:`inventor_patent_facts`)."""
    return cohorts.inventor_patent_facts(
        _t(spark, data_dir, "patent_inventor"), _t(spark, data_dir, "patent"),
        _t(spark, data_dir, "rawassignee"), _t(spark, data_dir, "geo_location"),
        _t(spark, data_dir, "inventor"))


def inventor_patent_facts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the inventor-by-patent fact table and return it as read back.

    One row per distinct (patent, inventor) with a known location: grant
    date and year, team size, place, primary assignee, office flag and the
    patent's distinct country count. The table is written as Parquet to
    ``output`` (a fresh folder under the session's checkpoint folder by
    default) so the cohort analyses start from it instead of re-running
    the joins.
    """
    path = output or new_output_dir(spark, "inventor_patent_facts")
    build_inventor_patent_facts(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_FACTS_SQL = r"""
WITH l AS (SELECT patent_id, inventor_id,
                  first(location_id ORDER BY sequence, location_id IS NULL, location_id) AS location_id
           FROM patent_inventor GROUP BY 1, 2),
team AS (SELECT patent_id, count(*) AS team_size FROM l GROUP BY 1),
pa AS (SELECT patent_id, arg_min(trim(organization), uuid) AS org FROM rawassignee
       WHERE sequence = 0 AND trim(organization) <> '' GROUP BY 1),
k AS (SELECT l.patent_id, l.inventor_id, p.date, year(p.date) AS year, t.team_size, l.location_id,
             coalesce(g.country, 'US') AS country, g.state,
             CASE WHEN length(g.county_fips) >= 5 THEN g.county_fips ELSE lpad(g.county_fips, 5, '0') END AS county_fips
      FROM l JOIN geo_location g ON g.id = l.location_id JOIN patent p ON p.id = l.patent_id
      JOIN team t ON t.patent_id = l.patent_id),
facts AS (
  SELECT k.*, count(DISTINCT country) OVER (PARTITION BY k.patent_id) AS n_countries, pa.org AS assignee, i.male_flag
  FROM k LEFT JOIN pa ON pa.patent_id = k.patent_id LEFT JOIN inventor i ON i.id = k.inventor_id)
"""

INVENTOR_PATENT_FACTS_SQL = _FACTS_SQL + "SELECT * FROM facts"

CAPPED_COUNTRY_TOTALS_SQL = _FACTS_SQL + """
SELECT country, count(*) AS n, least(count(*), 100000) AS capped, count(*) > 100000 AS is_capped FROM facts GROUP BY 1
"""

COUNTRY_FEMALE_SHARE_SQL = _FACTS_SQL + """
SELECT country, count(*) AS n_known, count(*) FILTER (WHERE male_flag = 0) AS n_female,
       count(*) FILTER (WHERE male_flag = 0) / count(*) AS share
FROM facts WHERE male_flag IN (0, 1) GROUP BY 1
"""

CLASS_PROFILE_BY_COUNTRY_SQL = _FACTS_SQL + """
, c AS (SELECT f.country, CASE WHEN f.male_flag = 0 THEN 'female' ELSE 'other' END AS grp, w.field_id AS class_id,
               count(*) AS n
        FROM facts f JOIN (SELECT DISTINCT patent_id, field_id FROM wipo) w USING (patent_id) GROUP BY 1, 2, 3)
SELECT *, coalesce(n / sum(n) OVER (PARTITION BY country, grp), 0) AS share FROM c
"""

GROUP_PROFILE_SQL = _FACTS_SQL + """
, m AS (SELECT male_flag, avg(team_size) AS team_size, avg(n_countries) AS n_countries,
               avg((n_countries > 1)::DOUBLE) AS multinational, avg((country = 'US')::DOUBLE) AS us,
               avg((assignee IS NOT NULL)::DOUBLE) AS has_assignee
        FROM facts WHERE male_flag IN (0, 1) GROUP BY 1),
u AS (UNPIVOT m ON team_size, n_countries, multinational, us, has_assignee INTO NAME metric VALUE v)
SELECT metric, max(v) FILTER (WHERE male_flag = 0) AS value_female, max(v) FILTER (WHERE male_flag = 1) AS value_male,
       max(v) FILTER (WHERE male_flag = 0) - max(v) FILTER (WHERE male_flag = 1) AS difference
FROM u GROUP BY 1
"""


def primary_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patent with its primary assignee (sequence 0, known organisation), NULLs if none."""
    return cohorts.primary_assignee(_t(spark, data_dir, "patent"), _t(spark, data_dir, "rawassignee"))


PRIMARY_ASSIGNEE_SQL = """
WITH cand AS (
  SELECT patent_id, arg_min(assignee_id, uuid) AS assignee_id, arg_min(trim(organization), uuid) AS organization
  FROM rawassignee WHERE sequence = 0 AND trim(organization) <> '' GROUP BY patent_id)
SELECT p.id AS patent_id, c.assignee_id, c.organization FROM patent p LEFT JOIN cand c ON c.patent_id = p.id
"""


def recent_inventor_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors of the latest grant year's patents, with their full patent histories."""
    patents = _t(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), "date",
                                                    F.year("date").alias("year"))
    latest = patents.agg(F.max("year").alias("recent_year"))
    # one-row aggregate joined on equality with the year
    recent = patents.join(F.broadcast(latest), patents["year"] == latest["recent_year"], "inner").select("patent_id")
    links = cohorts.distinct_links(_t(spark, data_dir, "patent_inventor"))
    cohort = links.join(recent, "patent_id", "left_semi").select("inventor_id").distinct()
    hist = links.join(cohort, "inventor_id", "left_semi").join(patents, "patent_id", "inner")
    return hist.join(F.broadcast(latest), how="left", on=hist["year"] == latest["recent_year"]).select(
        "inventor_id", "patent_id", "date", F.col("recent_year").isNotNull().alias("is_recent"))


RECENT_INVENTOR_HISTORIES_SQL = """
WITH y AS (SELECT max(year(date)) AS ry FROM patent),
links AS (SELECT DISTINCT patent_id, inventor_id FROM patent_inventor),
cohort AS (SELECT DISTINCT l.inventor_id FROM links l JOIN patent p ON p.id = l.patent_id, y WHERE year(p.date) = y.ry)
SELECT l.inventor_id, l.patent_id, p.date, year(p.date) = y.ry AS is_recent
FROM links l JOIN cohort c ON c.inventor_id = l.inventor_id JOIN patent p ON p.id = l.patent_id, y
"""


# Count and probability columns of the name dictionary's sources.
DICTIONARY_SOURCES = (("count_registry", "prob_fem_registry"), ("count_social", "prob_fem_social"))


def name_dictionary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given-name key, dictionary probability, office-flag probability and combined label per inventor."""
    inv = _t(spark, data_dir, "inventor").select(F.col("id").alias("inventor_id"),
                                                 C.name_key("name_first").alias("given"), "male_flag")
    scored = cohorts.score_by_dictionary(inv, F.col("given"), _t(spark, data_dir, "name_score"), "id", DICTIONARY_SOURCES)
    out = scored.withColumnRenamed("prob", "prob_fem").withColumn("pred_office", C.flag_probability("male_flag"))
    return out.select("inventor_id", "given", "prob_fem", "pred_office",
                      C.label_with_fallback("pred_office", "prob_fem").alias("label"))


NAME_DICTIONARY_SCORES_SQL = r"""
WITH i AS (
  SELECT id AS inventor_id, male_flag,
         coalesce(list_filter(string_split(lower(coalesce(name_first, '')), ' '), lambda w: NOT (length(w) <= 7 AND right(w, 1) IN ('.', '-')))[1],
                  string_split(lower(name_first), ' ')[1]) AS g FROM inventor),
k AS (SELECT inventor_id, male_flag, upper(substr(g, 1, 1)) || substr(g, 2) AS given FROM i),
s AS (
  SELECT id,
         (CASE WHEN count_registry IS NOT NULL AND prob_fem_registry IS NOT NULL THEN count_registry * prob_fem_registry ELSE 0 END
          + CASE WHEN count_social IS NOT NULL AND prob_fem_social IS NOT NULL THEN count_social * prob_fem_social ELSE 0 END)
         / nullif(CASE WHEN count_registry IS NOT NULL AND prob_fem_registry IS NOT NULL THEN count_registry ELSE 0 END
          + CASE WHEN count_social IS NOT NULL AND prob_fem_social IS NOT NULL THEN count_social ELSE 0 END, 0) AS prob_fem
  FROM name_score)
SELECT k.inventor_id, k.given, s.prob_fem, coalesce(1 - k.male_flag, 0.5) AS pred_office,
       CASE WHEN coalesce(1 - k.male_flag, 0.5) = 1 THEN 'F' WHEN coalesce(1 - k.male_flag, 0.5) = 0 THEN 'M'
            WHEN s.prob_fem > 0.5 THEN 'F' WHEN s.prob_fem < 0.5 THEN 'M' ELSE 'U' END AS label
FROM k LEFT JOIN s ON s.id = k.given
"""


def nested_patents(spark: SparkSession, data_dir: str, only: DataFrame | None = None) -> DataFrame:
    """One row per patent with sorted lists of its inventors, assignees and CPC groups.

    With ``only``, a table of ``patent_id``, other patents and their children are left out before nesting.
    """
    def part(name: str, key: str = "patent_id") -> DataFrame:
        rows = _t(spark, data_dir, name).withColumnRenamed(key, "patent_id")
        return rows if only is None else rows.join(only, "patent_id", "left_semi")

    patents = part("patent", "id").select("patent_id", "date", "title")
    inventors = part("patent_inventor").select(
        "patent_id", F.struct(F.col("sequence"), F.col("inventor_id")).alias("v")).distinct()
    assignees = part("rawassignee").select(
        "patent_id", F.struct(F.col("sequence"), F.col("organization")).alias("v"))
    classes = part("cpc_current").select("patent_id", F.col("group_id").alias("v")).distinct()
    return cohorts.nest_children(patents, "patent_id",
                                 {"inventors": inventors, "assignees": assignees, "classes": classes})


NESTED_PATENTS_SQL = r"""
WITH inv AS (SELECT patent_id, list({'sequence': sequence, 'inventor_id': inventor_id}
                                   ORDER BY sequence NULLS FIRST, inventor_id NULLS FIRST) AS inventors
             FROM (SELECT DISTINCT patent_id, sequence, inventor_id FROM patent_inventor) GROUP BY 1),
asg AS (SELECT patent_id, list({'sequence': sequence, 'organization': organization}
                               ORDER BY sequence NULLS FIRST, organization NULLS FIRST) AS assignees
        FROM rawassignee GROUP BY 1),
cls AS (SELECT patent_id, list(DISTINCT group_id ORDER BY group_id) AS classes FROM cpc_current GROUP BY 1)
SELECT p.id AS patent_id, p.date, p.title, coalesce(inv.inventors, []) AS inventors,
       coalesce(asg.assignees, []) AS assignees, coalesce(cls.classes, []) AS classes
FROM patent p LEFT JOIN inv ON inv.patent_id = p.id LEFT JOIN asg ON asg.patent_id = p.id
LEFT JOIN cls ON cls.patent_id = p.id
"""


def entity_search(spark: SparkSession, data_dir: str, prefix: str = "H0", matched_only: bool = True) -> DataFrame:
    """Nested patents with a CPC group starting with ``prefix``; optionally only the matching groups."""
    found = _t(spark, data_dir, "cpc_current").filter(F.col("group_id").startswith(prefix)).select("patent_id").distinct()
    matches = search_entities(nested_patents(spark, data_dir, found), "classes", lambda c: c.startswith(prefix), matched_only=matched_only)
    return matches.select("patent_id", "date", "classes", F.size("inventors").alias("n_inventors"))


ENTITY_SEARCH_SQL = "SELECT patent_id, date, list_filter(classes, lambda c: starts_with(c, 'H0')) AS classes, len(inventors)::INTEGER AS n_inventors FROM (" + NESTED_PATENTS_SQL + ") q WHERE len(list_filter(classes, lambda c: starts_with(c, 'H0'))) > 0"


def repeat_inventors(spark: SparkSession, data_dir: str, more_than: int = 1) -> DataFrame:
    """Links of inventors with more than ``more_than`` distinct patents."""
    links = cohorts.distinct_links(_t(spark, data_dir, "patent_inventor"))
    return cohorts.keep_supported(links, "inventor_id", more_than, count_name="n_patents").select(
        "patent_id", "inventor_id", "n_patents")


REPEAT_INVENTORS_SQL = """
WITH links AS (SELECT DISTINCT patent_id, inventor_id FROM patent_inventor),
n AS (SELECT inventor_id, count(*) AS n_patents FROM links GROUP BY 1 HAVING count(*) > 1)
SELECT l.patent_id, l.inventor_id, n.n_patents FROM links l JOIN n USING (inventor_id)
"""


def capped_country_totals(spark: SparkSession, data_dir: str, cap: int = 100000) -> DataFrame:
    """Fact rows per country, with totals above ``cap`` set to ``cap``."""
    facts = build_inventor_patent_facts(spark, data_dir)
    return facts.groupBy("country").agg(F.count(F.lit(1)).alias("n")).select(
        "country", "n", F.least(F.col("n"), F.lit(cap).cast("bigint")).alias("capped"),
        (F.col("n") > cap).alias("is_capped"))


def country_female_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of female-flagged fact rows per country among rows with a known flag."""
    facts = build_inventor_patent_facts(spark, data_dir)
    out = contrast.group_proportion(facts, "country", "male_flag", 0, [0, 1])
    return out.select("country", "n_known", F.col("n_positive").alias("n_female"), "share")


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and proportions of fact-row measures for female and male inventors, with the difference."""
    facts = build_inventor_patent_facts(spark, data_dir)
    metrics = {
        "team_size": F.col("team_size"),
        "n_countries": F.col("n_countries"),
        "multinational": F.col("n_countries") > 1,
        "us": F.col("country") == "US",
        "has_assignee": F.col("assignee").isNotNull(),
    }
    return contrast.group_profile(facts, "male_flag", metrics, 0, 1, "female", "male")


def _fact_groups(facts: DataFrame) -> DataFrame:
    return facts.withColumn("grp", F.when(F.col("male_flag") == 0, "female").otherwise("other"))


def class_profile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each country's fact rows per technology field, by inventor group."""
    facts = _fact_groups(build_inventor_patent_facts(spark, data_dir))
    out = contrast.class_profile(facts, _t(spark, data_dir, "wipo"), "country", "grp")
    return out.select("country", "grp", F.col("field_id").alias("class_id"), "n", "share")


def cumulative_class_profile(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Running shares of the top ``k`` fields, ranked by the female group's mean share over countries.

    Absent (country, group, field) cells count as 0. The ranking divides
    every field's summed female share by the same number of countries, so
    it orders by that sum.
    """
    prof = checkpointed(class_profile_by_country(spark, data_dir))
    return contrast.cumulative_profile(prof, "country", "grp", "class_id", "share", "female", "other", k).select(
        "country", "rank", "class_id", "cum_female", "cum_other", "gap")


CUMULATIVE_CLASS_PROFILE_SQL = CLASS_PROFILE_BY_COUNTRY_SQL.replace("SELECT *, coalesce(n / sum(n) OVER (PARTITION BY country, grp), 0) AS share FROM c",
                                       ", prof AS (SELECT *, coalesce(n / sum(n) OVER (PARTITION BY country, grp), 0) AS share FROM c)", 1) + """
, ranked AS (SELECT class_id, row_number() OVER (ORDER BY sum(share) FILTER (WHERE grp = 'female') DESC NULLS LAST, class_id) AS rank
             FROM prof GROUP BY 1 QUALIFY rank <= 20),
cells AS (SELECT country, class_id, sum(share) FILTER (WHERE grp = 'female') AS sf,
                 sum(share) FILTER (WHERE grp = 'other') AS so FROM prof GROUP BY 1, 2),
grid AS (SELECT co.country, r.rank, r.class_id, coalesce(c.sf, 0) AS sf, coalesce(c.so, 0) AS so
         FROM (SELECT DISTINCT country FROM prof) co CROSS JOIN ranked r
         LEFT JOIN cells c ON c.country = co.country AND c.class_id = r.class_id)
SELECT country, rank::INTEGER AS rank, class_id,
       sum(sf) OVER w AS cum_female, sum(so) OVER w AS cum_other, sum(sf) OVER w - sum(so) OVER w AS gap
FROM grid WINDOW w AS (PARTITION BY country ORDER BY rank ROWS UNBOUNDED PRECEDING)
"""


def last_known_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inventor's place on their latest patent (ties: greatest patent id, then smallest location id).

    Two grouped steps with partial aggregation, so a prolific inventor is
    reduced per task before the shuffle: the smallest location per
    (inventor, patent), then the latest patent per inventor.
    """
    links = _t(spark, data_dir, "patent_inventor").filter(F.col("location_id").isNotNull())
    patents = _t(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), "date")
    per_patent = links.groupBy("inventor_id", "patent_id").agg(F.min("location_id").alias("location_id")).join(
        patents, "patent_id", "inner")
    best = per_patent.groupBy("inventor_id").agg(
        F.max_by(F.struct("patent_id", "date", "location_id"), F.struct("date", "patent_id")).alias("b"))
    geo = _t(spark, data_dir, "geo_location").select(F.col("id").alias("location_id"), "country", "state")
    out = best.select("inventor_id", "b.*").join(geo, "location_id", "left")
    return out.select("inventor_id", "patent_id", "date", "location_id",
                      F.when(F.col("country").isNull() & F.col("state").isNotNull(), "US")
                      .otherwise(F.col("country")).alias("country"), "state")


LAST_KNOWN_LOCATION_SQL = """
WITH r AS (
  SELECT pi.inventor_id, pi.patent_id, p.date, pi.location_id,
         row_number() OVER (PARTITION BY pi.inventor_id ORDER BY p.date DESC, pi.patent_id DESC, pi.location_id) AS rn
  FROM patent_inventor pi JOIN patent p ON p.id = pi.patent_id WHERE pi.location_id IS NOT NULL)
SELECT r.inventor_id, r.patent_id, r.date, r.location_id,
       CASE WHEN g.country IS NULL AND g.state IS NOT NULL THEN 'US' ELSE g.country END AS country, g.state
FROM r LEFT JOIN geo_location g ON g.id = r.location_id WHERE rn = 1
"""


def team_size_and_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link row with its patent's team size and distinct inventor-country count."""
    links = _t(spark, data_dir, "patent_inventor").select("patent_id", "inventor_id", "location_id")
    return cohorts.with_group_stats(links, _t(spark, data_dir, "geo_location")).select(
        "patent_id", "inventor_id", "location_id", "team_size", "n_countries")


TEAM_SIZE_AND_COUNTRIES_SQL = r"""
WITH per AS (
  SELECT pi.patent_id, count(DISTINCT pi.inventor_id) AS team_size,
         count(DISTINCT CASE WHEN g.country IS NULL AND g.state IS NOT NULL THEN 'US' ELSE g.country END) AS n_countries
  FROM patent_inventor pi LEFT JOIN geo_location g ON g.id = pi.location_id GROUP BY 1)
SELECT pi.patent_id, pi.inventor_id, pi.location_id, per.team_size, per.n_countries
FROM patent_inventor pi JOIN per USING (patent_id)
"""


def _links_with_dates(spark, data_dir):
    links = cohorts.distinct_links(_t(spark, data_dir, "patent_inventor"))
    patents = _t(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), "date")
    return links.join(patents, "patent_id", "inner")


def inventor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inventor: patents, distinct co-inventors, first and last grant date, distinct grant years."""
    links = checkpointed(_links_with_dates(spark, data_dir))
    base = links.groupBy("inventor_id").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct(F.year("date")).alias("years_active"))
    partners = cohorts.distinct_partners(links.select("patent_id", "inventor_id"))
    return base.join(partners, "inventor_id").select("inventor_id", "n_patents", "n_partners", "first_date", "last_date", "years_active")


INVENTOR_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT pi.patent_id, pi.inventor_id, p.date FROM patent_inventor pi JOIN patent p ON p.id = pi.patent_id),
partners AS (SELECT a.inventor_id, count(DISTINCT b.inventor_id) AS n FROM l a JOIN l b ON a.patent_id = b.patent_id AND a.inventor_id <> b.inventor_id GROUP BY 1)
SELECT l.inventor_id, count(*) AS n_patents, coalesce(max(pr.n), 0) AS n_partners, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT year(date)) AS years_active
FROM l LEFT JOIN partners pr USING (inventor_id) GROUP BY l.inventor_id
"""


def assignee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignee: patents, distinct inventors, first and last grant date, distinct grant years."""
    patents = _t(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), "date")
    held = (_t(spark, data_dir, "rawassignee").filter(F.col("assignee_id").isNotNull())
            .select("assignee_id", "patent_id").distinct().join(patents, "patent_id", "inner"))
    base = held.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct(F.year("date")).alias("years_active"))
    links = cohorts.distinct_links(_t(spark, data_dir, "patent_inventor"))
    inv = (held.select("assignee_id", "patent_id").join(links, "patent_id", "inner")
           .groupBy("assignee_id").agg(F.count_distinct("inventor_id").alias("n_inventors")))
    out = base.join(inv, "assignee_id", "left").withColumn(
        "n_inventors", F.coalesce(F.col("n_inventors"), F.lit(0)).cast("bigint"))
    return out.select("assignee_id", "n_patents", "n_inventors", "first_date", "last_date", "years_active")


ASSIGNEE_ROLLUP_SQL = """
WITH h AS (SELECT DISTINCT r.assignee_id, r.patent_id, p.date FROM rawassignee r JOIN patent p ON p.id = r.patent_id WHERE r.assignee_id IS NOT NULL),
i AS (SELECT h.assignee_id, count(DISTINCT pi.inventor_id) AS n FROM h JOIN patent_inventor pi ON pi.patent_id = h.patent_id GROUP BY 1)
SELECT h.assignee_id, count(*) AS n_patents, coalesce(max(i.n), 0) AS n_inventors, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT year(date)) AS years_active
FROM h LEFT JOIN i USING (assignee_id) GROUP BY h.assignee_id
"""


def main_classes(classes: DataFrame) -> DataFrame:
    """``(patent_id, main_class)``: the group listed first, the one with the smallest ``uuid`` if several are."""
    return classes.filter(F.col("sequence") == 0).groupBy("patent_id").agg(F.min_by("group_id", "uuid").alias("main_class"))


def patent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patent: citations made and received, processing days, and the mean for its main CPC group."""
    patents = _t(spark, data_dir, "patent").select(
        F.col("id").alias("patent_id"), F.datediff("date", "filing_date").alias("processing_days"))
    cites = _t(spark, data_dir, "patent_citation").select("patent_id", "citation_id").distinct()
    made = cites.groupBy("patent_id").agg(F.count(F.lit(1)).alias("cites_made"))
    received = cites.groupBy(F.col("citation_id").alias("patent_id")).agg(F.count(F.lit(1)).alias("cites_received"))
    base = patents.join(main_classes(_t(spark, data_dir, "cpc_current")), "patent_id", "left")
    means = base.filter(F.col("main_class").isNotNull()).groupBy("main_class").agg(
        F.avg("processing_days").alias("class_mean_days"))
    out = (base.join(means, "main_class", "left").join(made, "patent_id", "left")
           .join(received, "patent_id", "left"))
    return out.select(
        "patent_id",
        F.coalesce(F.col("cites_made"), F.lit(0)).cast("bigint").alias("cites_made"),
        F.coalesce(F.col("cites_received"), F.lit(0)).cast("bigint").alias("cites_received"),
        "processing_days", "main_class", "class_mean_days")


PATENT_METRICS_SQL = """
WITH c AS (SELECT DISTINCT patent_id, citation_id FROM patent_citation),
made AS (SELECT patent_id, count(*) AS n FROM c GROUP BY 1),
rec AS (SELECT citation_id AS patent_id, count(*) AS n FROM c GROUP BY 1),
main AS (SELECT patent_id, arg_min(group_id, uuid) AS main_class FROM cpc_current WHERE sequence = 0 GROUP BY 1),
base AS (SELECT p.id AS patent_id, CAST(p.date - p.filing_date AS INTEGER) AS processing_days, m.main_class
         FROM patent p LEFT JOIN main m ON m.patent_id = p.id),
means AS (SELECT main_class, avg(processing_days) AS class_mean_days FROM base WHERE main_class IS NOT NULL GROUP BY 1)
SELECT b.patent_id, coalesce(made.n, 0) AS cites_made, coalesce(rec.n, 0) AS cites_received, b.processing_days,
       b.main_class, m.class_mean_days
FROM base b LEFT JOIN means m USING (main_class) LEFT JOIN made USING (patent_id) LEFT JOIN rec USING (patent_id)
"""


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grant year: link rows (repeats included), distinct patents and distinct inventors."""
    links = _t(spark, data_dir, "patent_inventor").select("patent_id", "inventor_id")
    patents = _t(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), F.year("date").alias("year"))
    return links.join(patents, "patent_id", "inner").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("patent_id").alias("n_patents"),
        F.count_distinct("inventor_id").alias("n_inventors"))


COHORT_COUNTS_SQL = """
SELECT year(p.date) AS year, count(*) AS n_rows, count(DISTINCT pi.patent_id) AS n_patents,
       count(DISTINCT pi.inventor_id) AS n_inventors
FROM patent_inventor pi JOIN patent p ON p.id = pi.patent_id GROUP BY 1
"""


def new_entrants_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventors counted in the grant year of their first patent, per year and flag group."""
    links = _links_with_dates(spark, data_dir)
    first = links.groupBy("inventor_id").agg(F.min(F.year("date")).alias("year"))
    flags = _t(spark, data_dir, "inventor").select(F.col("id").alias("inventor_id"), "male_flag")
    grp = F.when(F.col("male_flag") == 0, "female").when(F.col("male_flag") == 1, "male").otherwise("unknown")
    return (first.join(flags, "inventor_id", "left").groupBy("year", grp.alias("grp"))
            .agg(F.count(F.lit(1)).alias("n_new")).filter(F.col("year").isNotNull()))


NEW_ENTRANTS_BY_YEAR_SQL = """
WITH f AS (SELECT pi.inventor_id, min(year(p.date)) AS year FROM patent_inventor pi JOIN patent p ON p.id = pi.patent_id GROUP BY 1)
SELECT f.year, CASE WHEN i.male_flag = 0 THEN 'female' WHEN i.male_flag = 1 THEN 'male' ELSE 'unknown' END AS grp,
       count(*) AS n_new
FROM f LEFT JOIN inventor i ON i.id = f.inventor_id WHERE f.year IS NOT NULL GROUP BY 1, 2
"""


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and agreement with the office flag of the dictionary and combined labels."""
    scores = name_dictionary_scores(spark, data_dir)
    truth = F.when(F.col("pred_office") == 1.0, "F").when(F.col("pred_office") == 0.0, "M").otherwise("U")
    rows = scores.select(truth.alias("truth"), C.to_label("prob_fem").alias("dictionary"),
                         F.col("label").alias("combined"))
    return stats.label_agreement(rows, ["dictionary", "combined"], "truth")


LABEL_AGREEMENT_SQL = NAME_DICTIONARY_SCORES_SQL.replace("SELECT k.inventor_id, k.given,", ", sc AS (SELECT k.inventor_id, k.given,", 1) + """)
, r AS (SELECT CASE WHEN pred_office = 1 THEN 'F' WHEN pred_office = 0 THEN 'M' ELSE 'U' END AS truth,
               CASE WHEN prob_fem > 0.5 THEN 'F' WHEN prob_fem < 0.5 THEN 'M' ELSE 'U' END AS dictionary,
               label AS combined FROM sc),
u AS (SELECT truth, 'dictionary' AS labeller, dictionary AS label FROM r
      UNION ALL SELECT truth, 'combined', combined FROM r)
SELECT labeller, count(*) AS n, avg((label <> 'U')::DOUBLE) AS coverage, avg((label = truth)::DOUBLE) AS agreement,
       avg(CASE WHEN truth <> 'U' THEN (label = truth AND label <> 'U')::DOUBLE END) AS agreement_known
FROM u GROUP BY 1
"""


def location_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded state and county codes, the county's state and a filled-in country per place."""
    geo = _t(spark, data_dir, "geo_location")
    county5 = C.pad_fips("county_fips", 5)
    return geo.select("id", C.pad_fips("state_fips", 2).alias("state_fips2"), county5.alias("county_fips5"),
                      C.state_of(county5).alias("county_state"),
                      C.fill_country("country", "state").alias("country_filled"))


LOCATION_CLEANUP_SQL = """
SELECT id,
       CASE WHEN length(state_fips) >= 2 THEN state_fips ELSE lpad(state_fips, 2, '0') END AS state_fips2,
       CASE WHEN length(county_fips) >= 5 THEN county_fips ELSE lpad(county_fips, 5, '0') END AS county_fips5,
       substr(CASE WHEN length(county_fips) >= 5 THEN county_fips ELSE lpad(county_fips, 5, '0') END, 1, 2) AS county_state,
       CASE WHEN (country IS NULL OR trim(country) = '') AND state IS NOT NULL THEN 'US' ELSE country END AS country_filled
FROM geo_location
"""


def record_filter(spark: SparkSession, data_dir: str, patent_type: str = "utility",
                  date_from: str = "2015-01-01", date_to: str = "2019-12-31", min_claims: int = 20,
                  organization_contains: str = "corp") -> DataFrame:
    """Patents of a type, granted in a date range, with enough claims and a matching primary assignee."""
    patents = _t(spark, data_dir, "patent")
    primary = cohorts.primary_assignee(patents, _t(spark, data_dir, "rawassignee"))
    kept = patents.filter(
        (F.col("type") == patent_type) & F.col("date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
        & (F.col("num_claims") >= min_claims))
    out = kept.select(F.col("id").alias("patent_id"), "date", "num_claims").join(primary, "patent_id", "inner")
    return out.filter(F.lower("organization").contains(organization_contains.lower())).select(
        "patent_id", "date", "num_claims", "organization")



RECORD_FILTER_SQL = r"""
WITH pa AS (SELECT patent_id, arg_min(trim(organization), uuid) AS organization FROM rawassignee
            WHERE sequence = 0 AND trim(organization) <> '' GROUP BY 1)
SELECT p.id AS patent_id, p.date, p.num_claims, pa.organization
FROM patent p JOIN pa ON pa.patent_id = p.id
WHERE p.type = 'utility' AND p.date BETWEEN DATE '2015-01-01' AND DATE '2019-12-31' AND p.num_claims >= 20
  AND contains(lower(pa.organization), 'corp')
"""