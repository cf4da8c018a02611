"""How examination goes and ends: backlogs, waits for a decision, examiners' leniency, grounds of rejection, groups of inventors.

An application counts as decided when its status is "Patented Case" or begins
with "Abandoned". Every report first reduces its input to counts per art unit,
examiner or day, so a unit or examiner with very many applications costs its
later steps no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patent_spark.functions.columns import iso_date, name_key, strict_date
from patent_spark.operators.cohorts import score_by_dictionary
from patent_spark.operators.timeline import DEFAULT_SPANS
from patent_spark.plans import exam, office_actions
from patent_spark.plans.cohorts import DICTIONARY_SOURCES
from patent_spark.plans.reports import METRICS_SQL, metric_rows
from patent_spark.sources.exam_records import HISTORY, META
from patent_spark.sources.tables import read_table

ACTION_CODES = next(span.end for span in DEFAULT_SPANS if span.name == "Examiner to Action")
PATENTED = "coalesce(status = 'Patented Case', false)"
DECIDED = "coalesce(status = 'Patented Case' OR status LIKE 'Abandoned%', false)"


def utc_date(c) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def _filed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications with a filing date and an art unit; their event dates are read within the record."""
    dates = lambda events: F.transform(events, lambda event: strict_date(event["eventDate"]))
    history = F.coalesce(F.col(HISTORY), F.array())
    actions = F.filter(history, lambda event: event["eventCode"].rlike(ACTION_CODES))
    return exam.current(spark, data_dir).select(
        "application_number", F.col(f"{META}.groupArtUnitNumber.value").alias("art_unit"), F.col(f"{META}.applicationStatusCategory").alias("status"),
        iso_date(F.col(f"{META}.filingDate")).alias("filed"), F.array_max(dates(history)).alias("last_event"), dates(actions).alias("_actions"),
        utc_date("retrieved_at").alias("seen"),
    ).filter("filed IS NOT NULL AND art_unit IS NOT NULL").withColumn(
        "first_action", F.array_min(F.filter("_actions", lambda day: day >= F.col("filed")))).drop("_actions")


def art_unit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each art unit's backlog by month: applications filed, first acted on and still waiting, with their mean wait.

    Every application adds a row to the month of its filing and takes one from
    the month of its first action. The backlog is the running sum of these monthly
    totals; so is the sum of the waiting applications' filing days, which gives the mean wait.
    """
    last = read_table(spark, data_dir, "exam_record").agg(F.max(utc_date("retrieved_at")).alias("_last"))
    month = lambda c: F.trunc(c, "month")
    change = lambda when, filed, acted: F.struct(month(when).alias("month"), F.lit(filed).alias("f"), F.lit(acted).alias("a"),
                                                 ((filed - acted) * F.unix_date("filed")).cast("bigint").alias("d"))
    changes = _filed_applications(spark, data_dir).select(
        "art_unit", F.explode(F.array(change("filed", 1, 0), change("first_action", 0, 1))).alias("_c")).select("art_unit", "_c.*").filter("month IS NOT NULL")
    monthly = changes.groupBy("art_unit", "month").agg(F.sum("f").alias("f"), F.sum("a").alias("a"), F.sum("d").alias("d"))
    units = monthly.groupBy("art_unit").agg(F.min("month").alias("_first")).withColumn("_last", last.scalar()).filter(F.col("_first") <= month("_last"))
    months = units.select("art_unit", F.explode(F.sequence("_first", month("_last"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("art_unit").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    rows = months.join(monthly, ["art_unit", "month"], "left").select(
        "art_unit", "month", none("f").alias("n_filed"), none("a").alias("n_acted"),
        none(F.sum(F.col("f") - F.col("a")).over(so_far)).alias("n_waiting"), F.sum("d").over(so_far).alias("_days"))
    return rows.select("art_unit", "month", "n_filed", "n_acted", "n_waiting",
                       F.when(F.col("n_waiting") > 0, F.unix_date(F.last_day("month")) - F.col("_days") / F.col("n_waiting")).alias("mean_wait_days"))


ART_UNIT_BACKLOG_SQL = f"""
WITH records AS ({exam.EXAM_RECORD_INGEST_SQL}), events AS ({exam.EXAM_EVENT_TABLE_SQL}),
a AS (SELECT r.application_number, r.art_unit, r.filing_date AS filed,
             min(e.event_date) FILTER (WHERE e.event_date >= r.filing_date AND regexp_matches(e.event_code, '^(?:CT|EX\\.R|N/=\\.)')) AS acted
      FROM records r LEFT JOIN events e USING (application_number) WHERE r.filing_date IS NOT NULL AND r.art_unit IS NOT NULL GROUP BY ALL),
m AS (SELECT art_unit, unnest(generate_series(date_trunc('month', min(filed)), (SELECT date_trunc('month', max(retrieved_at)) FROM exam_record)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
      FROM a GROUP BY 1)
SELECT m.art_unit, m.month, count(*) FILTER (WHERE date_trunc('month', filed) = month) AS n_filed, count(*) FILTER (WHERE date_trunc('month', acted) = month) AS n_acted,
       count(*) FILTER (WHERE filed <= last_day(month) AND (acted IS NULL OR acted > last_day(month))) AS n_waiting,
       avg(last_day(month) - filed) FILTER (WHERE filed <= last_day(month) AND (acted IS NULL OR acted > last_day(month))) AS mean_wait_days
FROM m JOIN a USING (art_unit) GROUP BY 1, 2
"""


def decision_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each art unit's applications still undecided after so many days, by the product-limit estimate.

    Undecided applications count as waiting until their record was retrieved,
    so they lower no share but keep the later ones from being taken over decided applications alone.
    """
    ended = F.expr(DECIDED) & F.col("last_event").isNotNull()
    waits = _filed_applications(spark, data_dir).select(
        "art_unit", ended.alias("_ended"), F.datediff(F.when(ended, F.col("last_event")).otherwise(F.col("seen")), "filed").alias("days")).filter("days >= 0")
    daily = waits.groupBy("art_unit", "days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_ended").alias("n_decided"))
    by_days = Window.partitionBy("art_unit").orderBy("days")
    rows = daily.withColumn("n_open", F.sum("_n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    share = F.product(1 - F.col("n_decided") / F.col("n_open")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("open_share", share).filter("n_decided > 0").select("art_unit", "days", "n_open", "n_decided", "open_share")


DECISION_WAITING_CURVE_SQL = f"""
WITH records AS ({exam.EXAM_RECORD_INGEST_SQL}), events AS ({exam.EXAM_EVENT_TABLE_SQL}),
last_event AS (SELECT application_number, max(event_date) AS d FROM events GROUP BY 1),
w AS (SELECT art_unit, {DECIDED} AND d IS NOT NULL AS ended, CASE WHEN {DECIDED} AND d IS NOT NULL THEN d ELSE retrieved_at::DATE END - filing_date AS days
      FROM records LEFT JOIN last_event USING (application_number) WHERE filing_date IS NOT NULL AND art_unit IS NOT NULL),
t AS (SELECT art_unit, days, count(*) AS n_decided FROM w WHERE ended AND days >= 0 GROUP BY 1, 2),
o AS (SELECT t.*, (SELECT count(*) FROM w WHERE w.art_unit = t.art_unit AND w.days >= t.days) AS n_open FROM t)
SELECT art_unit, days::INTEGER AS days, n_open, n_decided, product(1 - n_decided / n_open) OVER (PARTITION BY art_unit ORDER BY days) AS open_share FROM o
"""


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return office_actions.build_actions(spark, data_dir).select("action_id", F.trim("application_number").alias("application_number"), "examiner_id", "submission_date")


def examiner_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How readily each examiner allows applications, against colleagues who decided applications of the same art unit and filing year.

    An application belongs to the examiner of its latest action. Peers are counted
    per unit, year and examiner: a colleague's share is the total of unit and year less the examiner's own part.
    """
    owner = _actions(spark, data_dir).filter("examiner_id IS NOT NULL").groupBy("application_number").agg(
        F.max_by("examiner_id", F.struct("submission_date", "action_id")).alias("examiner_id"))
    records = exam.build_application_table(spark, data_dir).filter(DECIDED).select(
        "application_number", "art_unit", F.year("filing_date").alias("year"), F.expr(PATENTED).cast("int").alias("_allowed"))
    own = records.join(owner, "application_number").groupBy("art_unit", "year", "examiner_id").agg(F.count(F.lit(1)).alias("n"), F.sum("_allowed").alias("a"))
    group = Window.partitionBy("art_unit", "year")
    peers = own.withColumn("_n", F.sum("n").over(group) - F.col("n")).withColumn("_a", F.sum("a").over(group) - F.col("a"))
    met = F.col("art_unit").isNotNull() & F.col("year").isNotNull() & (F.col("_n") > 0)
    totals = peers.groupBy("examiner_id").agg(
        F.sum("n").alias("n_decided"), F.sum("a").alias("n_allowed"), F.coalesce(F.sum(F.when(met, F.col("n"))), F.lit(0)).alias("n_compared"),
        F.sum(F.when(met, F.col("a"))).alias("_a"), F.sum(F.when(met, F.col("n") * F.col("_a") / F.col("_n"))).alias("_expected"))
    share = lambda c: F.try_divide(F.col(c), F.col("n_compared"))
    return totals.select("examiner_id", "n_decided", "n_allowed", (F.col("n_allowed") / F.col("n_decided")).alias("allowance_rate"), "n_compared",
                         share("_expected").alias("expected_rate"), (share("_a") - share("_expected")).alias("leniency"))


EXAMINER_LENIENCY_SQL = f"""
WITH actions AS ({office_actions.OFFICE_ACTION_INGEST_SQL}), records AS ({exam.EXAM_RECORD_INGEST_SQL}),
owner AS (SELECT DISTINCT ON (trim(application_number)) trim(application_number) AS application_number, examiner_id
          FROM actions WHERE examiner_id IS NOT NULL ORDER BY trim(application_number), submission_date DESC NULLS LAST, action_id DESC),
d AS (SELECT application_number, examiner_id, art_unit, year(filing_date) AS y, {PATENTED}::INT AS allowed FROM records JOIN owner USING (application_number) WHERE {DECIDED}),
p AS (SELECT d.application_number, avg(o.allowed) AS expected FROM d JOIN d o ON o.art_unit = d.art_unit AND o.y = d.y AND o.examiner_id <> d.examiner_id GROUP BY 1)
SELECT examiner_id, count(*) AS n_decided, sum(allowed) AS n_allowed, avg(allowed) AS allowance_rate, count(expected) AS n_compared, avg(expected) AS expected_rate,
       avg(allowed) FILTER (WHERE expected IS NOT NULL) - avg(expected) AS leniency
FROM d LEFT JOIN p USING (application_number) GROUP BY 1
"""


def rejection_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per art unit and ground of rejection: how often it returns, and how often such applications become patents, against the unit's others."""
    records = exam.build_application_table(spark, data_dir).filter("art_unit IS NOT NULL").select(
        "application_number", "art_unit", F.expr(DECIDED).cast("int").alias("d"), F.expr(PATENTED).cast("int").alias("p"))
    units = records.join(_actions(spark, data_dir), "application_number", "left_semi").groupBy("art_unit").agg(F.sum("d").alias("_d"), F.sum("p").alias("_p"))
    grounds = office_actions.office_action_rejections(spark, data_dir).filter("rejection_type IS NOT NULL").groupBy(
        F.trim("application_number").alias("application_number"), "rejection_type").agg((F.min("action_id") != F.max("action_id")).alias("_again"))
    found = grounds.join(records, "application_number").groupBy("art_unit", "rejection_type").agg(
        F.count(F.lit(1)).alias("n_applications"), F.count_if("_again").alias("n_repeated"), F.sum("d").alias("n_decided"), F.sum("p").alias("p"))
    return found.join(units, "art_unit").select(
        "art_unit", "rejection_type", "n_applications", "n_repeated", "n_decided", F.try_divide("p", "n_decided").alias("patented_share"),
        F.try_divide(F.col("_p") - F.col("p"), F.col("_d") - F.col("n_decided")).alias("other_share"),
    ).withColumn("difference", F.col("patented_share") - F.col("other_share"))


REJECTION_OUTCOMES_SQL = f"""
WITH actions AS ({office_actions.OFFICE_ACTION_INGEST_SQL}), rejections AS ({office_actions.OFFICE_ACTION_REJECTIONS_SQL}), records AS ({exam.EXAM_RECORD_INGEST_SQL}),
a AS (SELECT application_number, art_unit, {DECIDED} AS decided, {PATENTED}::INT AS patented FROM records
      WHERE art_unit IS NOT NULL AND application_number IN (SELECT trim(application_number) FROM actions)),
g AS (SELECT trim(application_number) AS application_number, rejection_type, count(DISTINCT action_id) AS n FROM rejections WHERE rejection_type IS NOT NULL GROUP BY 1, 2),
pairs AS (SELECT DISTINCT art_unit, rejection_type FROM a JOIN g USING (application_number))
SELECT art_unit, rejection_type, count(n) AS n_applications, count(*) FILTER (WHERE n > 1) AS n_repeated, count(n) FILTER (WHERE decided) AS n_decided,
       avg(patented) FILTER (WHERE decided AND n > 0) AS patented_share, avg(patented) FILTER (WHERE decided AND n IS NULL) AS other_share,
       avg(patented) FILTER (WHERE decided AND n > 0) - avg(patented) FILTER (WHERE decided AND n IS NULL) AS difference
FROM pairs JOIN a USING (art_unit) LEFT JOIN g USING (application_number, rejection_type) GROUP BY 1, 2
"""


def applicant_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the applications of female- and male-labelled inventors fare in examination, each inventor counted once, by their first application.

    Groups come from the given name and the name dictionary alone; an inventor is a
    given name, family name and country.
    """
    blank = lambda c: F.coalesce(F.trim(c) == "", F.lit(True))
    rows = exam.build_application_inventors(spark, data_dir).filter(~blank("first_name") & F.col("last_name").isNotNull())
    rows = rows.withColumn("country", F.when(blank("country") & ~blank("state"), "US").otherwise(F.col("country")))
    teams = rows.groupBy("application_number").agg(F.count(F.lit(1)).alias("team_size"))
    person = ["first_name", "last_name", "country"]
    facts = F.struct(*[c for c in rows.columns if c not in person])
    first = rows.groupBy(*person).agg(F.min_by(facts, F.struct("application_number", "position")).alias("_r")).select(*person, "_r.*").join(teams, "application_number")
    scored = score_by_dictionary(first, name_key("first_name"), read_table(spark, data_dir, "name_score"), "id", DICTIONARY_SOURCES)
    value = lambda test: F.avg(F.when(test, F.col("v")))
    groups = metric_rows(scored, "prob").groupBy("metric").agg(
        value(F.col("prob") > 0.5).alias("value_female"), value(F.col("prob") < 0.5).alias("value_male"),
        value(F.coalesce(F.col("prob") == 0.5, F.lit(True))).alias("value_unknown"))
    return groups.select("metric", "value_female", "value_male", (F.col("value_female") - F.col("value_male")).alias("difference"), "value_unknown")


APPLICANT_GROUP_OUTCOMES_SQL = f"""
WITH ai AS ({exam.APPLICATION_INVENTORS_SQL}),
r AS (SELECT * REPLACE (CASE WHEN coalesce(trim(country), '') = '' AND coalesce(trim(state), '') <> '' THEN 'US' ELSE country END AS country),
             count(*) OVER (PARTITION BY application_number) AS team FROM ai WHERE trim(first_name) <> '' AND last_name IS NOT NULL),
one AS (SELECT *, row_number() OVER (PARTITION BY first_name, last_name, country ORDER BY application_number, position) AS k,
               coalesce(list_filter(string_split(lower(first_name), ' '), lambda w: NOT (length(w) <= 7 AND right(w, 1) IN ('.', '-')))[1], string_split(lower(first_name), ' ')[1]) AS g FROM r),
dictionary AS (SELECT id, (CASE WHEN prob_fem_registry IS NULL THEN 0 ELSE coalesce(count_registry, 0) * prob_fem_registry END + CASE WHEN prob_fem_social IS NULL THEN 0 ELSE coalesce(count_social, 0) * prob_fem_social END)
                      / nullif(CASE WHEN prob_fem_registry IS NULL THEN 0 ELSE coalesce(count_registry, 0) END + CASE WHEN prob_fem_social IS NULL THEN 0 ELSE coalesce(count_social, 0) END, 0) AS prob FROM name_score),
s AS (SELECT one.*, CASE WHEN prob > 0.5 THEN 'f' WHEN prob < 0.5 THEN 'm' ELSE 'u' END AS s
      FROM one LEFT JOIN dictionary ON dictionary.id = upper(substr(g, 1, 1)) || substr(g, 2) WHERE k = 1),
m AS (SELECT s, unnest([{METRICS_SQL}]) AS x FROM s)
SELECT x.metric AS metric, avg(x.v) FILTER (WHERE s = 'f') AS value_female, avg(x.v) FILTER (WHERE s = 'm') AS value_male,
       avg(x.v) FILTER (WHERE s = 'f') - avg(x.v) FILTER (WHERE s = 'm') AS difference, avg(x.v) FILTER (WHERE s = 'u') AS value_unknown
FROM m GROUP BY 1
"""
