"""Jobs over examination records: ingest, events, span timings, inventors and exports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patent_spark.functions import columns as C
from patent_spark.functions.text import tokens
from patent_spark.operators import stats, timeline
from patent_spark.sources import exam_records as X
from patent_spark.sources.files import export
from patent_spark.sources.tables import new_output_dir, read_table, stored


def _records(spark, data_dir):
    return read_table(spark, data_dir, "exam_record")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per application (lazy)."""
    return X.current_records(_records(spark, data_dir))


def build_application_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.application_table(current(spark, data_dir))


def exam_record_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One current row per application, newest retrieval winning; records without a number set aside.

    Writes two Parquet tables under ``output`` (a fresh folder by default):
    ``applications`` and ``rejects``, and returns the applications as read
    back. The choice of the current record is deterministic, so a rerun on
    the same files writes the same table.
    """
    base = output or new_output_dir(spark, "exam_record_ingest")
    records = _records(spark, data_dir)
    _, rejected = X.split_records(records)
    rejected.write.mode("errorifexists").parquet(f"{base}/rejects")
    X.application_table(X.current_records(records)).write.mode("errorifexists").parquet(f"{base}/applications")
    return spark.read.parquet(f"{base}/applications")


EXAM_RECORD_INGEST_SQL = """
WITH a AS (
  SELECT *, trim(patentCaseMetadata.applicationNumberText.value) AS application_number,
         coalesce(len(prosecutionHistoryDataBag.prosecutionHistoryData), 0) AS n_events
  FROM exam_record WHERE trim(patentCaseMetadata.applicationNumberText.value) <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY application_number ORDER BY retrieved_at DESC, source_file DESC, n_events DESC) AS rn,
             count(*) OVER (PARTITION BY application_number) AS n_versions FROM a)
SELECT application_number,
       try_strptime(substr(patentCaseMetadata.filingDate, 1, 10), '%Y-%m-%d')::DATE AS filing_date,
       patentCaseMetadata.groupArtUnitNumber.value AS art_unit,
       patentCaseMetadata.applicationStatusCategory AS status,
       patentCaseMetadata.applicationTypeCategory AS app_type,
       patentCaseMetadata.businessEntityStatusCategory AS entity_size,
       coalesce(lower(patentCaseMetadata.firstInventorToFileIndicator) = 'true', false) AS first_to_file,
       patentCaseMetadata.patentPublicationIdentification.publicationNumber AS publication_number,
       try_strptime(substr(patentCaseMetadata.patentPublicationIdentification.publicationDate, 1, 10), '%Y-%m-%d')::DATE AS publication_date,
       n_events::INTEGER AS n_events, retrieved_at, source_file, n_versions
FROM r WHERE rn = 1
"""


def exam_event_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write one event row per stored history entry of each current record; return it as read back."""
    path = output or new_output_dir(spark, "exam_event_table")
    X.event_rows(current(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


EXAM_EVENT_TABLE_SQL = r"""
WITH a AS (
  SELECT trim(patentCaseMetadata.applicationNumberText.value) AS application_number,
         coalesce(len(prosecutionHistoryDataBag.prosecutionHistoryData), 0) AS n_events, *
  FROM exam_record WHERE trim(patentCaseMetadata.applicationNumberText.value) <> ''),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_number
        ORDER BY retrieved_at DESC, source_file DESC, n_events DESC) AS rn FROM a) WHERE rn = 1)
SELECT application_number, u.pos::INTEGER AS position, u.ev.eventDate AS raw_date,
       CASE WHEN regexp_matches(u.ev.eventDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(u.ev.eventDate, '%Y-%m-%d')::DATE END AS event_date,
       u.ev.eventCode AS event_code,
       (CASE WHEN regexp_matches(u.ev.eventDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN try_strptime(u.ev.eventDate, '%Y-%m-%d')::DATE END) IS NOT NULL AS date_valid
FROM c, (SELECT unnest(prosecutionHistoryDataBag.prosecutionHistoryData) AS ev,
                generate_subscripts(prosecutionHistoryDataBag.prosecutionHistoryData, 1) AS pos) u
"""


def build_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.event_rows(current(spark, data_dir))


def event_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-end event pairs per application and span, first in first out, with days between."""
    return timeline.event_spans(build_event_table(spark, data_dir))


def build_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir)
    spans = timeline.event_spans(X.event_rows(cur))
    return timeline.timing_summary(cur.select("application_number"), spans)


def application_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: first duration of each span, mean action days, rounds and any acceptance."""
    return build_timing_summary(spark, data_dir)


def head_cycle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the first stored forward-to-examiner event to the first stored action event."""
    return timeline.head_cycle_days(build_event_table(spark, data_dir))


HEAD_CYCLE_DAYS_SQL = """
WITH a AS (
  SELECT trim(patentCaseMetadata.applicationNumberText.value) AS application_number,
         coalesce(len(prosecutionHistoryDataBag.prosecutionHistoryData), 0) AS n_events, *
  FROM exam_record WHERE trim(patentCaseMetadata.applicationNumberText.value) <> ''),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_number
        ORDER BY retrieved_at DESC, source_file DESC, n_events DESC) AS rn FROM a) WHERE rn = 1),
e AS (SELECT application_number, u.pos AS position, u.ev.eventDate AS raw_date, u.ev.eventCode AS code,
             CASE WHEN regexp_matches(u.ev.eventDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN try_strptime(u.ev.eventDate, '%Y-%m-%d')::DATE END AS d
      FROM c, (SELECT unnest(prosecutionHistoryDataBag.prosecutionHistoryData) AS ev,
                      generate_subscripts(prosecutionHistoryDataBag.prosecutionHistoryData, 1) AS pos) u),
fp AS (SELECT application_number, min(position) AS p FROM e WHERE code = 'FWDX' GROUP BY 1),
xp AS (SELECT application_number, min(position) AS p FROM e
       WHERE regexp_matches(code, '^(CTNF|CTFR|EX\\.R|N/=\\.)') GROUP BY 1)
SELECT fp.application_number, f.d AS forward_date, x.d AS action_date, x.code AS action_event,
       CAST(x.d - f.d AS INTEGER) AS days
FROM fp JOIN xp USING (application_number)
JOIN e f ON f.application_number = fp.application_number AND f.position = fp.p
JOIN e x ON x.application_number = xp.application_number AND x.position = xp.p
"""


_CURRENT_EVENTS_SQL = r"""
WITH a AS (
  SELECT trim(patentCaseMetadata.applicationNumberText.value) AS application_number,
         coalesce(len(prosecutionHistoryDataBag.prosecutionHistoryData), 0) AS n_events, *
  FROM exam_record WHERE trim(patentCaseMetadata.applicationNumberText.value) <> ''),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY application_number
        ORDER BY retrieved_at DESC, source_file DESC, n_events DESC) AS rn FROM a) WHERE rn = 1),
e AS (SELECT application_number, u.pos AS position, u.ev.eventCode AS code,
             CASE WHEN regexp_matches(u.ev.eventDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN try_strptime(u.ev.eventDate, '%Y-%m-%d')::DATE END AS d
      FROM c, (SELECT unnest(prosecutionHistoryDataBag.prosecutionHistoryData) AS ev,
                      generate_subscripts(prosecutionHistoryDataBag.prosecutionHistoryData, 1) AS pos) u),
k AS (SELECT application_number, position, d, code,
             row_number() OVER (PARTITION BY application_number ORDER BY d, position) AS k,
             count(*) OVER (PARTITION BY application_number) AS n FROM e WHERE d IS NOT NULL),
spans(span, s_re, e_re, b_re) AS (VALUES
  ('Initial Classification', '^PGPC$', '^(?:OI|PG$)', '^DOCK$'),
  ('Art Unit to Examiner', '^DOCK$', '^FWDX$', '^(?:CTFR|EX\.R|N/=\.)'),
  ('Examiner to Action', '^FWDX$', '^(?:CT|EX\.R|N/=\.)', '^(?:DOCK$|A)')),
f AS (SELECT k.*, spans.span,
             coalesce(regexp_matches(code, s_re), false)::INT AS s, coalesce(regexp_matches(code, e_re), false)::INT AS e,
             coalesce(regexp_matches(code, b_re), false)::INT AS b FROM k, spans),
g AS (SELECT *, sum(b) OVER (PARTITION BY application_number, span ORDER BY k ROWS UNBOUNDED PRECEDING) AS seg FROM f),
h AS (SELECT *, sum(s) OVER w AS cs, sum(e) OVER w AS ce FROM g
      WINDOW w AS (PARTITION BY application_number, span, seg ORDER BY k ROWS UNBOUNDED PRECEDING)),
i AS (SELECT *, ce - (cs - s) AS w FROM h),
j AS (SELECT *, greatest(0, coalesce(max(w) OVER (PARTITION BY application_number, span, seg ORDER BY k
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS u FROM i),
st AS (SELECT application_number, span, seg, cs AS idx, k, d, code, n FROM j WHERE s = 1),
en AS (SELECT application_number, span, seg, ce - u AS idx, k, d, code FROM j WHERE e = 1 AND w <= u),
pairs AS (
  SELECT st.application_number, st.span, (st.n - st.k + 1)::INTEGER AS start, st.d AS start_date,
         st.code AS start_event, (st.n - en.k + 1)::INTEGER AS "end", en.d AS end_date, en.code AS end_event,
         (en.d - st.d)::INTEGER AS days
  FROM st JOIN en USING (application_number, span, seg, idx))
"""

EVENT_SPANS_SQL = _CURRENT_EVENTS_SQL + "SELECT * FROM pairs"

APPLICATION_TIMING_SUMMARY_SQL = _CURRENT_EVENTS_SQL + """
, firsts AS (
  SELECT application_number, span, arg_min(days, (start_date, -start)) AS d FROM pairs GROUP BY 1, 2),
act AS (
  SELECT application_number, avg(days) AS mean_action_days, count(*) AS rounds,
         bool_or(end_event NOT IN ('CTNF', 'CTFR')) AS any_accepts
  FROM pairs WHERE span = 'Examiner to Action' GROUP BY 1)
SELECT c.application_number,
       max(CASE WHEN f.span = 'Initial Classification' THEN f.d END)::INTEGER AS initial_classification_days,
       max(CASE WHEN f.span = 'Art Unit to Examiner' THEN f.d END)::INTEGER AS art_unit_days,
       max(CASE WHEN f.span = 'Examiner to Action' THEN f.d END)::INTEGER AS first_action_days,
       max(act.mean_action_days) AS mean_action_days, coalesce(max(act.rounds), 0)::INTEGER AS rounds,
       coalesce(bool_or(act.any_accepts), false) AS any_accepts
FROM c LEFT JOIN firsts f USING (application_number) LEFT JOIN act USING (application_number)
GROUP BY c.application_number
"""


def inventors_from_exam_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventor rows from the nested parties of each application's current record."""
    return X.inventor_rows(current(spark, data_dir))


INVENTORS_FROM_EXAM_RECORDS_SQL = _CURRENT_EVENTS_SQL.split("e AS (", 1)[0].rstrip().rstrip(",") + r"""
, ct AS (SELECT application_number,
                coalesce(regexp_replace(patentCaseMetadata.patentPublicationIdentification.publicationNumber,
                                        '^(.*?)-?([0-9]+)-?', '\1-\2-'), '') AS guid,
                flatten(list_transform(
                  list_filter(coalesce(patentCaseMetadata.partyBag.applicantBagOrInventorBagOrOwnerBag, []),
                              lambda b: b.inventorOrDeceasedInventor IS NOT NULL),
                  lambda b: flatten(list_transform(b.inventorOrDeceasedInventor,
                                                   lambda i: coalesce(i.contactOrPublicationContact, []))))) AS cts
         FROM c),
rows AS (SELECT guid, application_number, unnest(cts) AS x, generate_subscripts(cts, 1) AS position FROM ct)
SELECT guid, application_number, position::INTEGER AS position,
       x.name.personNameOrOrganizationNameOrEntityName[1].personStructuredName.firstName AS first_name,
       x.name.personNameOrOrganizationNameOrEntityName[1].personStructuredName.middleName AS middle_name,
       x.name.personNameOrOrganizationNameOrEntityName[1].personStructuredName.lastName AS last_name,
       x.countryCode AS country, x.geographicRegionName.value AS state, x.cityName AS city
FROM rows
"""


def build_application_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = stored(current(spark, data_dir), "current_records")
    spans = timeline.event_spans(X.event_rows(cur))
    timing = timeline.timing_summary(cur.select("application_number"), spans)
    m = "patentCaseMetadata"
    classes = F.col(f"{m}.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag")
    joined_classes = F.array_join(classes, " ")
    facts = [
        C.iso_date(F.col(f"{m}.patentPublicationIdentification.publicationDate")).alias("publication_date"),
        F.col(f"{m}.groupArtUnitNumber.value").alias("art_unit"),
        F.col(f"{m}.applicationStatusCategory").alias("status"),
        F.col(f"{m}.applicationTypeCategory").alias("app_type"),
        F.col(f"{m}.businessEntityStatusCategory").alias("entity_size"),
        F.coalesce(F.col(f"{m}.firstInventorToFileIndicator"), F.lit("false")).alias("first_to_file"),
        F.when(F.size(classes) > 0, joined_classes).alias("classification"),
    ]
    out = X.inventor_rows(cur, outer=True, facts=facts).join(timing, "application_number", "left")
    return out.select(
        "guid", "application_number", "position", "first_name", "middle_name", "last_name",
        C.full_name("first_name", "middle_name", "last_name").alias("full_name"),
        "country", "state", "city", "publication_date", "art_unit", "status", "app_type", "entity_size",
        "first_to_file", "classification", "initial_classification_days", "first_action_days", "rounds",
        "any_accepts",
    )


def application_inventors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the application-inventor table (inventors with application facts and timings); return it."""
    path = output or new_output_dir(spark, "application_inventors")
    build_application_inventors(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


APPLICATION_INVENTORS_SQL = APPLICATION_TIMING_SUMMARY_SQL.replace("SELECT c.application_number,", ", timing AS (SELECT c.application_number,", 1) + r"""
)
, ct AS (SELECT application_number,
                coalesce(regexp_replace(patentCaseMetadata.patentPublicationIdentification.publicationNumber,
                                        '^(.*?)-?([0-9]+)-?', '\1-\2-'), '') AS guid,
                flatten(list_transform(
                  list_filter(coalesce(patentCaseMetadata.partyBag.applicantBagOrInventorBagOrOwnerBag, []),
                              lambda b: b.inventorOrDeceasedInventor IS NOT NULL),
                  lambda b: flatten(list_transform(b.inventorOrDeceasedInventor,
                                                   lambda i: coalesce(i.contactOrPublicationContact, []))))) AS cts,
                patentCaseMetadata AS m
         FROM c),
rows AS (SELECT guid, application_number, m, unnest(CASE WHEN len(cts) > 0 THEN cts ELSE [NULL] END) AS x,
                unnest(CASE WHEN len(cts) > 0 THEN generate_series(1, len(cts)) ELSE [0] END) AS position FROM ct),
flat AS (
  SELECT guid, application_number, position::INTEGER AS position,
         x.name.personNameOrOrganizationNameOrEntityName[1].personStructuredName.firstName AS first_name,
         x.name.personNameOrOrganizationNameOrEntityName[1].personStructuredName.middleName AS middle_name,
         x.name.personNameOrOrganizationNameOrEntityName[1].personStructuredName.lastName AS last_name,
         x.countryCode AS country, x.geographicRegionName.value AS state, x.cityName AS city,
         try_strptime(substr(m.patentPublicationIdentification.publicationDate, 1, 10), '%Y-%m-%d')::DATE AS publication_date,
         m.groupArtUnitNumber.value AS art_unit, m.applicationStatusCategory AS status,
         m.applicationTypeCategory AS app_type, m.businessEntityStatusCategory AS entity_size,
         coalesce(m.firstInventorToFileIndicator, 'false') AS first_to_file,
         CASE WHEN len(m.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag) > 0
              THEN array_to_string(m.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag, ' ')
         END AS classification
  FROM rows)
SELECT f.guid, f.application_number, f.position, f.first_name, f.middle_name, f.last_name,
       nullif(concat_ws(' ', f.first_name, f.middle_name, f.last_name), '') AS full_name,
       f.country, f.state, f.city, f.publication_date, f.art_unit, f.status, f.app_type, f.entity_size,
       f.first_to_file, f.classification, t.initial_classification_days, t.first_action_days, t.rounds, t.any_accepts
FROM flat f LEFT JOIN timing t USING (application_number)
"""


EXPORT_COLUMNS = ("guid", "application_number", "first_name", "middle_name", "last_name", "country", "state",
                  "city", "art_unit")


def grouped_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export application-inventor rows as gzip CSV, one folder per art unit (``NA`` when missing).

    Files carry a header line and ``NA`` for NULL. Returns the exported rows
    with their ``file_group``, computed once for both.
    """
    path = output or new_output_dir(spark, "grouped_export")
    rows = stored(build_application_inventors(spark, data_dir).select(
        *EXPORT_COLUMNS, F.coalesce(F.col("art_unit"), F.lit("NA")).alias("file_group")), "exported_rows")
    export(rows, path, fmt="csv", by="file_group")
    return rows


GROUPED_EXPORT_SQL = ("SELECT guid, application_number, first_name, middle_name, last_name, country, state, city, "
                      "art_unit, coalesce(art_unit, 'NA') AS file_group FROM (" + APPLICATION_INVENTORS_SQL + ") q")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of examination timings and of grant dates (days since 1970)."""
    timing = build_timing_summary(spark, data_dir)
    values = stats.measures_long(timing, {name: F.col(name) for name in ("first_action_days", "mean_action_days", "rounds")})
    grants = stats.measures_long(read_table(spark, data_dir, "patent"), {"date": F.unix_date("date")})
    return stats.summarize(values.unionByName(grants))


NUMERIC_SUMMARY_SQL = APPLICATION_TIMING_SUMMARY_SQL.replace("SELECT c.application_number,", ", ts AS (SELECT c.application_number,", 1) + """)
, long AS (
  SELECT 'first_action_days' AS measure, first_action_days::DOUBLE AS v FROM ts
  UNION ALL SELECT 'mean_action_days', mean_action_days FROM ts
  UNION ALL SELECT 'rounds', rounds::DOUBLE FROM ts
  UNION ALL SELECT 'date', (date - DATE '1970-01-01')::DOUBLE FROM patent)
SELECT measure, count(v) AS n, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, avg(v) AS mean, max(v) AS max
FROM long GROUP BY 1
"""


def timing_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of timing measures on pairwise-complete applications."""
    timing = build_timing_summary(spark, data_dir)
    return stats.correlation_matrix(timing, ["initial_classification_days", "art_unit_days",
                                             "first_action_days", "mean_action_days", "rounds"])


TIMING_CORRELATION_MATRIX_SQL = APPLICATION_TIMING_SUMMARY_SQL.replace(
    "SELECT c.application_number,", ", ts AS (SELECT c.application_number,", 1) + """)
, long AS (
  SELECT application_number, 'initial_classification_days' AS m, initial_classification_days::DOUBLE AS v FROM ts
  UNION ALL SELECT application_number, 'art_unit_days' AS m, art_unit_days::DOUBLE AS v FROM ts
  UNION ALL SELECT application_number, 'first_action_days' AS m, first_action_days::DOUBLE AS v FROM ts
  UNION ALL SELECT application_number, 'mean_action_days' AS m, mean_action_days::DOUBLE AS v FROM ts
  UNION ALL SELECT application_number, 'rounds' AS m, rounds::DOUBLE AS v FROM ts),
measure_pairs AS (SELECT a.m AS x, b.m AS y, CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN a.v END AS vx,
                 CASE WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN b.v END AS vy
          FROM long a JOIN long b USING (application_number))
SELECT x, y, count(vx) AS n,
       CASE WHEN count(vx) >= 2 AND stddev_samp(vx) > 0 AND stddev_samp(vy) > 0
            THEN covar_samp(vx, vy) / (stddev_samp(vx) * stddev_samp(vy)) END AS r
FROM measure_pairs GROUP BY 1, 2
"""


def approx_first_action_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of days to first action per art unit (bounded-memory sketches).

    ``percentile_approx`` returns values of the data whose rank is within
    ``n / accuracy`` of the exact rank; ``n`` is exact.
    """
    cur = current(spark, data_dir)
    timing = timeline.timing_summary(cur.select("application_number"),
                                     timeline.event_spans(X.event_rows(cur)))
    units = cur.select("application_number", F.col("patentCaseMetadata.groupArtUnitNumber.value").alias("art_unit"))
    rows = timing.join(units, "application_number").filter(
        F.col("first_action_days").isNotNull() & F.col("art_unit").isNotNull())
    q = F.percentile_approx("first_action_days", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("art_unit").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "art_unit", "n", F.col("_q")[0].cast("int").alias("q1"), F.col("_q")[1].cast("int").alias("median"),
        F.col("_q")[2].cast("int").alias("q3"))


def min_match_search(spark: SparkSession, data_dir: str,
                     terms: tuple[str, ...] = ("abandoned", "failure", "office", "respond"),
                     fraction: float = 0.75) -> DataFrame:
    """Applications whose status, class strings and inventor cities hold at least a share of the terms."""
    cur = current(spark, data_dir)
    m = "patentCaseMetadata"
    classes = F.coalesce(F.col(f"{m}.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag"),
                         F.array().cast("array<string>"))
    cities = F.transform(X.inventor_contacts(), lambda contact: contact["cityName"])
    text = F.concat_ws(" ", F.col(f"{m}.applicationStatusCategory"), F.array_join(classes, " "),
                       F.array_join(cities, " "))
    need = math.ceil(fraction * len(terms))
    rows = cur.select(
        "application_number",
        F.size(F.array_intersect(F.array_distinct(tokens(text)), F.array(*[F.lit(t) for t in terms])))
        .cast("int").alias("n_matched"))
    return rows.filter(F.col("n_matched") >= need)


MIN_MATCH_SEARCH_SQL = _CURRENT_EVENTS_SQL.split("e AS (", 1)[0].rstrip().rstrip(",") + r"""
, inv AS (SELECT application_number, unnest(flatten(list_transform(
            list_filter(coalesce(patentCaseMetadata.partyBag.applicantBagOrInventorBagOrOwnerBag, []),
                        lambda b: b.inventorOrDeceasedInventor IS NOT NULL),
            lambda b: flatten(list_transform(b.inventorOrDeceasedInventor,
                                             lambda i: coalesce(i.contactOrPublicationContact, [])))))) AS ct
          FROM c),
cities AS (SELECT application_number, list(ct.cityName) FILTER (WHERE ct.cityName IS NOT NULL) AS cl FROM inv GROUP BY 1),
txt AS (SELECT c.application_number,
               concat_ws(' ', c.patentCaseMetadata.applicationStatusCategory,
                         array_to_string(coalesce(c.patentCaseMetadata.patentClassificationBag.cpcClassificationBagOrIPCClassificationOrECLAClassificationBag, []), ' '),
                         array_to_string(coalesce(ci.cl, []), ' ')) AS t
        FROM c LEFT JOIN cities ci USING (application_number)),
m AS (SELECT application_number,
             len(list_intersect(list_distinct(regexp_extract_all(lower(t), '[\p{L}\p{Nd}]+')),
                                ['abandoned', 'failure', 'office', 'respond']))::INTEGER AS n_matched FROM txt)
SELECT * FROM m WHERE n_matched >= 3
"""


def pending_exam_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications named in office actions that have no examination record yet."""
    actions = read_table(spark, data_dir, "office_action")
    wanted = actions.select("id", F.trim(F.get(F.col("patentApplicationNumber"), 0)).alias("application_number"))
    wanted = wanted.filter(F.col("application_number").isNotNull() & (F.col("application_number") != ""))
    landed = _records(spark, data_dir).select(X.application_number_of().alias("application_number"))
    pending = wanted.join(landed, "application_number", "left_anti")
    return pending.groupBy("application_number").agg(F.count_distinct("id").alias("n_actions"))


PENDING_EXAM_RECORDS_SQL = """
WITH w AS (SELECT id, trim(patentApplicationNumber[1]) AS application_number FROM office_action)
SELECT application_number, count(DISTINCT id) AS n_actions FROM w
WHERE application_number <> ''
  AND application_number NOT IN (SELECT trim(patentCaseMetadata.applicationNumberText.value) FROM exam_record
                                 WHERE patentCaseMetadata.applicationNumberText.value IS NOT NULL)
GROUP BY 1
"""
