"""Finished reports: group contrasts by organisation, place and class, and studies of applications and examiners.

Groups go by the label of each inventor's name (see ``name_dictionary_scores``) unless a
report says otherwise. Each report joins tables that are reduced to one row per key
first, so repeated links or rows never multiply its figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_spark.functions.columns import application_digits, normalize_guid
from patent_spark.operators import stats
from patent_spark.operators.cohorts import distinct_links, lookup
from patent_spark.operators.contrast import crosstab_percent, with_percents
from patent_spark.operators.text import sparse_corr
from patent_spark.plans import cohorts, exam, flows, office_actions, pages, search
from patent_spark.sources.tables import checkpointed, new_output_dir, read_table


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.name_dictionary_scores(spark, data_dir).select("inventor_id", "label")


def _team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(patent_id, any_female, any_known)`` of every patent with an inventor link."""
    links = distinct_links(read_table(spark, data_dir, "patent_inventor")).join(_labels(spark, data_dir), "inventor_id", "left")
    female = F.coalesce(F.col("label") == "F", F.lit(False))
    return links.groupBy("patent_id").agg(F.max(female).alias("any_female"), F.max(female | F.coalesce(F.col("label") == "M", F.lit(False))).alias("any_known"))


def _differences(counts: DataFrame, a: str, b: str) -> DataFrame:
    """Add each group's percentages over all rows and their difference."""
    return with_percents(counts, {f"pct_{a}": f"n_{a}", f"pct_{b}": f"n_{b}"}).withColumn("difference", F.col(f"pct_{a}") - F.col(f"pct_{b}"))


def organisation_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations over- and under-represented among patents with a female-labelled inventor.

    Patents count by their primary assignee's id, so spellings of a name do not split it.
    """
    held = cohorts.primary_assignee(spark, data_dir).filter(F.col("assignee_id").isNotNull()).join(_team_groups(spark, data_dir), "patent_id")
    counts = held.groupBy("assignee_id").agg(
        F.min("organization").alias("organization"), F.count_if("any_female").alias("n_any"), F.count_if(~F.col("any_female")).alias("n_none"))
    return _differences(counts, "any", "none")


ORGANISATION_CONTRAST_SQL = f"""
WITH labels AS ({cohorts.NAME_DICTIONARY_SCORES_SQL}), primary_one AS ({cohorts.PRIMARY_ASSIGNEE_SQL}),
team AS (SELECT patent_id, coalesce(bool_or(label = 'F'), false) AS f FROM patent_inventor LEFT JOIN labels USING (inventor_id) GROUP BY 1),
c AS (SELECT assignee_id, min(organization) AS organization, count(*) FILTER (WHERE f) AS n_any, count(*) FILTER (WHERE NOT f) AS n_none
      FROM primary_one JOIN team USING (patent_id) WHERE assignee_id IS NOT NULL GROUP BY 1),
p AS (SELECT *, coalesce(100.0 * n_any / nullif(sum(n_any) OVER (), 0), 0) AS pct_any, coalesce(100.0 * n_none / nullif(sum(n_none) OVER (), 0), 0) AS pct_none FROM c)
SELECT *, pct_any - pct_none AS difference FROM p
"""


def inventor_place_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where female- and male-labelled inventors were last seen, by country, state and county.

    Percentages are taken within a level, over the inventors whose place is known at it.
    """
    places = cohorts.location_cleanup(spark, data_dir).select(F.col("id").alias("location_id"), "state_fips2", "county_fips5")
    seen = cohorts.last_known_location(spark, data_dir).join(_labels(spark, data_dir).filter(F.col("label").isin("F", "M")), "inventor_id")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("place")) for level, c in
                       (("country", "country"), ("state", "state_fips2"), ("county", "county_fips5"))])
    rows = seen.join(places, "location_id", "left").select("label", F.explode(levels).alias("_l")).select("label", "_l.*").filter(F.trim("place") != "")
    counts = rows.groupBy("level", "place").agg(F.count_if(F.col("label") == "F").alias("n_female"), F.count_if(F.col("label") == "M").alias("n_male"))
    totals = counts.groupBy("level").agg(F.sum("n_female").alias("_f"), F.sum("n_male").alias("_m"))
    pct = {f"pct_{group}": F.coalesce(F.try_divide(100.0 * F.col(f"n_{group}"), F.col(total)), F.lit(0.0)) for group, total in (("female", "_f"), ("male", "_m"))}
    return counts.join(totals, "level").withColumns(pct).withColumn("difference", F.col("pct_female") - F.col("pct_male")).drop("_f", "_m")


INVENTOR_PLACE_CONTRAST_SQL = f"""
WITH labels AS ({cohorts.NAME_DICTIONARY_SCORES_SQL}), last_seen AS ({cohorts.LAST_KNOWN_LOCATION_SQL}), clean AS ({cohorts.LOCATION_CLEANUP_SQL}),
s AS (SELECT l.label, k.country, c.state_fips2, c.county_fips5 FROM last_seen k JOIN labels l USING (inventor_id) LEFT JOIN clean c ON c.id = k.location_id
      WHERE l.label IN ('F', 'M')),
r AS (SELECT 'country' AS level, country AS place, label FROM s UNION ALL SELECT 'state', state_fips2, label FROM s UNION ALL SELECT 'county', county_fips5, label FROM s),
c AS (SELECT level, place, count(*) FILTER (WHERE label = 'F') AS n_female, count(*) FILTER (WHERE label = 'M') AS n_male FROM r WHERE trim(place) <> '' GROUP BY 1, 2),
p AS (SELECT *, coalesce(100.0 * n_female / nullif(sum(n_female) OVER (PARTITION BY level), 0), 0) AS pct_female,
             coalesce(100.0 * n_male / nullif(sum(n_male) OVER (PARTITION BY level), 0), 0) AS pct_male FROM c)
SELECT *, pct_female - pct_male AS difference FROM p
"""


def class_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How patents with and without a female-labelled inventor differ in each class, and how that gap moves over the years.

    Patents with an inventor of known label count. ``trend`` correlates the year with
    the year's difference over all years; years in which a class is absent enter as 0
    without a row of their own, since only sums over the years are needed.
    """
    teams = checkpointed(_team_groups(spark, data_dir).filter("any_known").select("patent_id", "any_female").join(
        read_table(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), F.year("date").alias("year")), "patent_id", "left"))
    classes = read_table(spark, data_dir, "cpc_current").select("patent_id", F.col("group_id").alias("class_id")).distinct()
    cells = checkpointed(teams.join(classes, "patent_id").groupBy("class_id", "year").agg(F.count_if("any_female").alias("n_any"), F.count_if(~F.col("any_female")).alias("n_none")))
    overall = _differences(cells.groupBy("class_id").agg(F.sum("n_any").alias("n_any"), F.sum("n_none").alias("n_none")), "any", "none")

    in_year = cells.groupBy("year").agg(F.sum("n_any").alias("_any"), F.sum("n_none").alias("_none"))
    both = (F.col("_any") > 0) & (F.col("_none") > 0)
    y = F.when(both, 100.0 * F.col("n_any") / F.col("_any") - 100.0 * F.col("n_none") / F.col("_none")).otherwise(0.0)
    x = F.col("year") - 2000
    sums = cells.join(in_year, "year").withColumn("_y", y).groupBy("class_id").agg(F.sum("_y").alias("Sy"), F.sum(F.col("_y") ** 2).alias("Syy"), F.sum(F.col("_y") * x).alias("Sxy"))
    years = teams.select("year").filter("year is not null").distinct()
    n, sx, sxx = (years.agg(total).scalar() for total in (F.count("*"), F.sum(x), F.sum(x * x)))
    trend = sums.select("class_id", sparse_corr(n, sx, sxx, F.col("Sy"), F.col("Syy"), F.col("Sxy")).alias("trend"))

    titles = pages.class_schedules(spark, data_dir).select(F.col("class").alias("class_id"), F.col("description").alias("title")).distinct()
    found = lookup(overall.join(trend, "class_id", "left"), titles, "class_id", ["title"], [F.col("title").asc_nulls_last()])
    return found.select("class_id", "title", "n_any", "n_none", "pct_any", "pct_none", "difference", "trend")


# Without the titles, which are read from stored pages.
CLASS_GAP_REPORT_SQL = f"""
WITH labels AS ({cohorts.NAME_DICTIONARY_SCORES_SQL}),
team AS (SELECT patent_id, bool_or(label = 'F') AS f FROM patent_inventor JOIN labels USING (inventor_id) WHERE label IN ('F', 'M') GROUP BY 1),
t AS (SELECT team.*, year(p.date) AS y FROM team LEFT JOIN patent p ON p.id = team.patent_id),
r AS (SELECT DISTINCT group_id AS class_id, patent_id, f, y FROM cpc_current JOIN t USING (patent_id)),
c AS (SELECT class_id, count(*) FILTER (WHERE f) AS n_any, count(*) FILTER (WHERE NOT f) AS n_none FROM r GROUP BY 1),
grid AS (SELECT class_id, years.y, (SELECT count(*) FROM r WHERE r.y = years.y AND f) AS fa, (SELECT count(*) FROM r WHERE r.y = years.y AND NOT f) AS fn
         FROM c CROSS JOIN (SELECT DISTINCT y FROM t WHERE y IS NOT NULL) years),
yearly AS (SELECT g.class_id, g.y, CASE WHEN fa > 0 AND fn > 0 THEN 100.0 * count(r.patent_id) FILTER (WHERE f) / fa - 100.0 * count(r.patent_id) FILTER (WHERE NOT f) / fn ELSE 0 END AS d
           FROM grid g LEFT JOIN r ON r.class_id = g.class_id AND r.y = g.y GROUP BY g.class_id, g.y, fa, fn),
tr AS (SELECT class_id, CASE WHEN stddev_samp(d) > 0 AND stddev_samp(y) > 0 THEN corr(d, y) END AS trend FROM yearly GROUP BY 1),
p AS (SELECT *, coalesce(100.0 * n_any / nullif(sum(n_any) OVER (), 0), 0) AS pct_any, coalesce(100.0 * n_none / nullif(sum(n_none) OVER (), 0), 0) AS pct_none FROM c)
SELECT p.*, pct_any - pct_none AS difference, trend FROM p LEFT JOIN tr USING (class_id)
"""


def entrant_field_balance(spark: SparkSession, data_dir: str, a: str = "6", b: str = "16") -> DataFrame:
    """How first-time inventors of each group split between two technology fields, per year.

    Patents with exactly one of the fields count. ``balance`` runs from -100 (all enter in ``a``) to 100 (all in ``b``).
    """
    fields = read_table(spark, data_dir, "wipo").filter(F.col("field_id").isin(a, b)).groupBy("patent_id").agg(F.min("field_id").alias("field"), F.max("field_id").alias("_other"))
    patents = read_table(spark, data_dir, "patent").select(F.col("id").alias("patent_id"), "date")
    links = distinct_links(read_table(spark, data_dir, "patent_inventor")).join(fields.filter("field = _other"), "patent_id").join(patents, "patent_id")
    first = links.groupBy("inventor_id").agg(F.min_by(F.struct("date", "field"), F.struct("date", "patent_id")).alias("_f"))
    groups = _labels(spark, data_dir).filter(F.col("label").isin("F", "M")).select("inventor_id", F.when(F.col("label") == "F", "female").otherwise("male").alias("grp"))
    entrants = first.join(groups, "inventor_id").select(F.year("_f.date").alias("year"), "grp", F.col("_f.field").alias("field"))
    cells = crosstab_percent(entrants, "field", "grp", by=["year"])
    of = lambda field, c: F.sum(F.when(F.col("field") == field, F.col(c)).otherwise(0))
    return cells.groupBy("year", "grp").agg(of(a, "n").alias("n_a"), of(b, "n").alias("n_b"), (of(b, "pct") - of(a, "pct")).alias("balance"))


ENTRANT_FIELD_BALANCE_SQL = f"""
WITH labels AS ({cohorts.NAME_DICTIONARY_SCORES_SQL}),
f AS (SELECT patent_id, min(field_id) AS field FROM wipo WHERE field_id IN ('6', '16') GROUP BY 1 HAVING count(DISTINCT field_id) = 1),
e AS (SELECT inventor_id, label, field, date, row_number() OVER (PARTITION BY inventor_id ORDER BY date, patent_id) AS k
      FROM patent_inventor JOIN f USING (patent_id) JOIN patent p ON p.id = patent_id JOIN labels USING (inventor_id) WHERE label IN ('F', 'M'))
SELECT year(date)::INTEGER AS year, CASE label WHEN 'F' THEN 'female' ELSE 'male' END AS grp, count(*) FILTER (WHERE field = '6') AS n_a,
       count(*) FILTER (WHERE field = '16') AS n_b, 100.0 * (count(*) FILTER (WHERE field = '16') - count(*) FILTER (WHERE field = '6')) / count(*) AS balance
FROM e WHERE k = 1 GROUP BY 1, 2
"""


def organisation_attraction_trends(spark: SparkSession, data_dir: str, last: int = 11, recent: int = 4) -> DataFrame:
    """Which organisations attract moving inventors of each group, per year, and where the difference rises or falls.

    Trends weigh late years more (the cubed index of the year) and are given for organisations
    whose groups differ in each of the ``last`` latest years.
    """
    moves = flows.organisation_moves(spark, data_dir).filter(F.col("male_flag").isin(0, 1)).withColumn("year", F.year("date"))
    cells = checkpointed(moves.groupBy("org", "year").agg(F.count_if(F.col("male_flag") == 0).alias("n_female"), F.count_if(F.col("male_flag") == 1).alias("n_male")))
    totals = cells.groupBy("year").agg(F.sum("n_female").alias("_f"), F.sum("n_male").alias("_m"))
    # Every organisation gets every year: the years are a short list that each row carries.
    years = cells.agg(F.collect_set("year")).scalar()
    grid = cells.select("org").distinct().select("org", F.explode(years).alias("year")).join(cells, ["org", "year"], "left").join(totals, "year")
    n = {group: F.coalesce(f"n_{group}", F.lit(0).cast("long")) for group in ("female", "male")}
    pct = {group: F.coalesce(F.try_divide(100.0 * n[group], F.col(total)), F.lit(0.0)) for group, total in (("female", "_f"), ("male", "_m"))}
    rows = checkpointed(grid.select(F.col("org").alias("organization"), "year", n["female"].alias("n_female"), n["male"].alias("n_male"), (pct["female"] - pct["male"]).alias("difference")))

    late = rows.join(rows.select("year").distinct().orderBy(F.desc("year")).limit(last), "year", "left_semi")
    steady = late.groupBy("organization").agg(F.min(F.col("difference") != 0).alias("_all")).filter("_all").select("organization")
    steady_rows = rows.join(steady, "organization", "left_semi")
    trend = stats.trend_scores(steady_rows, "organization", "year", "difference", last, 3).withColumnRenamed("r", "trend")
    late_trend = stats.trend_scores(steady_rows, "organization", "year", "difference", recent, 3).withColumnRenamed("r", "recent_trend")
    return rows.join(trend, "organization", "left").join(late_trend, "organization", "left").select(
        "organization", "year", "n_female", "n_male", "difference", "trend", "recent_trend")


def examiner_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each examiner takes from receiving an application to the first action, over all applications they acted on."""
    number = F.trim("application_number")
    handled = office_actions.build_actions(spark, data_dir).filter(F.col("examiner_id").isNotNull()).select(
        "examiner_id", F.when(number != "", number).alias("application_number")).distinct()
    days = exam.head_cycle_days(spark, data_dir).groupBy("application_number").agg(F.min("days").alias("days"))
    timed = handled.join(days, "application_number", "left").groupBy("examiner_id").agg(
        F.count("application_number").alias("n_applications"), F.count("days").alias("n_timed"), F.avg("days").alias("mean_days"),
        F.percentile("days", 0.5).alias("median_days"), F.min("days").cast("int").alias("min_days"), F.max("days").cast("int").alias("max_days"))
    names = office_actions.examiner_directory(spark, data_dir)
    return timed.join(names, "examiner_id", "left").select(
        "examiner_id", F.coalesce("signed", "intext").alias("name"), "n_applications", "n_timed", "mean_days", "median_days", "min_days", "max_days")


# Without the names, which come from the texts of the actions.
EXAMINER_TIMING_REPORT_SQL = f"""
WITH actions AS ({office_actions.OFFICE_ACTION_INGEST_SQL}), cycle AS ({exam.HEAD_CYCLE_DAYS_SQL}),
h AS (SELECT DISTINCT examiner_id, nullif(trim(application_number), '') AS application_number FROM actions WHERE examiner_id IS NOT NULL)
SELECT examiner_id, count(application_number) AS n_applications, count(days) AS n_timed, avg(days) AS mean_days, median(days)::DOUBLE AS median_days,
       min(days)::INTEGER AS min_days, max(days)::INTEGER AS max_days
FROM h LEFT JOIN cycle USING (application_number) GROUP BY 1
"""


def outcome_metrics() -> dict[str, Column]:
    """Twelve measures of an application, as shares (0 or 1) or values, from a row of the application-inventor table with ``team_size``."""
    share = lambda test: test.cast("double")
    return {
        "us": share(F.col("country") == "US"),
        "california": F.when(F.col("country") == "US", share(F.col("state") == "CA")),
        "utility": share(F.col("app_type") == "Utility"),
        "small_business": share(F.col("entity_size") != "UNDISCOUNTED"),
        "first_inventor": share(F.col("first_to_file") == "true"),
        "accepted": share(F.col("any_accepts")),
        "patented": share(F.col("status") == "Patented Case"),
        "year": F.year("publication_date").cast("double"),
        "team_size": F.when(F.col("team_size") > 0, F.col("team_size")).cast("double"),
        "classification_days": F.col("initial_classification_days").cast("double"),
        "first_action_days": F.col("first_action_days").cast("double"),
        "rounds": F.when(F.col("rounds") != 0, F.col("rounds")).cast("double"),
    }


def metric_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per measure of each row: ``metric`` and its value ``v``, beside the columns to ``keep``."""
    metrics = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("v")) for name, value in outcome_metrics().items()])
    return rows.select(*keep, F.explode(metrics).alias("_m")).select(*keep, "_m.*")


def _first_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application: its first inventor's, with the number of inventor rows as ``team_size``."""
    rows = exam.build_application_inventors(spark, data_dir)
    return rows.groupBy("application_number").agg(
        F.min_by(F.struct(*[c for c in rows.columns if c != "application_number"]), F.col("position")).alias("_r"), F.count_if(F.col("position") > 0).alias("team_size")
    ).select("application_number", "_r.*", "team_size")


def search_set_profile(spark: SparkSession, data_dir: str, a: str = "inventor-a", b: str = "inventor-b") -> DataFrame:
    """The applications of two saved searches side by side: origin, team size, timings, acceptance and patenting."""
    sets = read_table(spark, data_dir, "search_hit").groupBy(application_digits("applicationNumber").alias("application_number")).agg(
        F.max(F.col("search_label") == a).alias("in_a"), F.max(F.col("search_label") == b).alias("in_b"))
    rows = _first_inventors(spark, data_dir).join(sets, "application_number")
    return metric_rows(rows, "in_a", "in_b").groupBy("metric").agg(F.avg(F.when(F.col("in_a"), F.col("v"))).alias("value_a"), F.avg(F.when(F.col("in_b"), F.col("v"))).alias("value_b")).withColumn(
        "difference", F.col("value_a") - F.col("value_b"))


# The same measures for a row with the team size in "team".
METRICS_SQL = """
  {'metric': 'us', 'v': (country = 'US')::INT::DOUBLE}, {'metric': 'california', 'v': CASE WHEN country = 'US' THEN (state = 'CA')::INT END},
  {'metric': 'utility', 'v': (app_type = 'Utility')::INT}, {'metric': 'small_business', 'v': (entity_size <> 'UNDISCOUNTED')::INT},
  {'metric': 'first_inventor', 'v': (first_to_file = 'true')::INT}, {'metric': 'accepted', 'v': any_accepts::INT},
  {'metric': 'patented', 'v': (status = 'Patented Case')::INT}, {'metric': 'year', 'v': year(publication_date)},
  {'metric': 'team_size', 'v': nullif(team, 0)}, {'metric': 'classification_days', 'v': initial_classification_days},
  {'metric': 'first_action_days', 'v': first_action_days}, {'metric': 'rounds', 'v': nullif(rounds, 0)}"""

SEARCH_SET_PROFILE_SQL = f"""
WITH ai AS ({exam.APPLICATION_INVENTORS_SQL}),
one AS (SELECT *, count(*) FILTER (WHERE position > 0) OVER (PARTITION BY application_number) AS team,
               row_number() OVER (PARTITION BY application_number ORDER BY position) AS k FROM ai),
hits AS (SELECT DISTINCT replace(replace(applicationNumber, '/', ''), ',', '') AS application_number, search_label AS s FROM search_hit WHERE search_label IN ('inventor-a', 'inventor-b')),
r AS (SELECT * FROM one JOIN hits USING (application_number) WHERE k = 1),
m AS (SELECT s, unnest([{METRICS_SQL}]) AS x FROM r)
SELECT x.metric AS metric, avg(x.v) FILTER (WHERE s = 'inventor-a') AS value_a, avg(x.v) FILTER (WHERE s = 'inventor-b') AS value_b,
       avg(x.v) FILTER (WHERE s = 'inventor-a') - avg(x.v) FILTER (WHERE s = 'inventor-b') AS difference
FROM m GROUP BY 1
"""


def seed_study_applications(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every application handled by the examiners of the seed set, with its record, timings and text.

    Writes three tables under ``output`` (a new folder by default): ``applications``, which is
    returned, ``records_to_fetch`` (applications without an examination record) and
    ``documents_to_fetch`` (publications whose document has not landed).
    """
    base = output or new_output_dir(spark, "seed_study")
    clean = F.trim(application_digits("application_number"))
    handled = office_actions.seed_examiner_expansion(spark, data_dir).filter(F.col("application_number").isNotNull()).groupBy(clean.alias("application_number")).agg(
        F.max("is_seed").alias("is_seed"), F.count_distinct("examiner_id").alias("n_examiners"))
    records = exam.build_application_table(spark, data_dir).select(
        "application_number", "art_unit", "status", normalize_guid("publication_number").alias("_guid"), F.lit(True).alias("has_record"))
    timings = exam.build_timing_summary(spark, data_dir).select("application_number", "first_action_days", "mean_action_days", "rounds", "any_accepts")
    documents = search.documents(spark, data_dir).select(F.col("guid_norm").alias("_guid"), F.col("guid_norm"), "abstract_tagged")
    found = handled.join(records, "application_number", "left").join(timings, "application_number", "left").join(documents, "_guid", "left")
    found.withColumn("has_record", F.coalesce("has_record", F.lit(False))).write.parquet(f"{base}/applications")
    rows = spark.read.parquet(f"{base}/applications")
    rows.filter("not has_record").select("application_number").write.parquet(f"{base}/records_to_fetch")
    rows.filter("_guid is not null and guid_norm is null").select("application_number", F.col("_guid").alias("guid")).write.parquet(f"{base}/documents_to_fetch")
    return rows.select("application_number", "is_seed", "n_examiners", "has_record", "art_unit", "status", "first_action_days", "mean_action_days", "rounds",
                       "any_accepts", "guid_norm", "abstract_tagged")


# Without the documents, whose texts have a reference query of their own.
SEED_STUDY_APPLICATIONS_SQL = f"""
WITH expansion AS ({office_actions.SEED_EXAMINER_EXPANSION_SQL}), records AS ({exam.EXAM_RECORD_INGEST_SQL}), timing AS ({exam.APPLICATION_TIMING_SUMMARY_SQL}),
h AS (SELECT trim(replace(replace(application_number, '/', ''), ',', '')) AS application_number, bool_or(is_seed) AS is_seed, count(DISTINCT examiner_id) AS n_examiners
      FROM expansion WHERE application_number IS NOT NULL GROUP BY 1)
SELECT h.*, r.application_number IS NOT NULL AS has_record, r.art_unit, r.status, t.first_action_days, t.mean_action_days, t.rounds, t.any_accepts
FROM h LEFT JOIN records r USING (application_number) LEFT JOIN timing t USING (application_number)
"""
