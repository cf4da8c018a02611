import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from patent_spark.operators import timeline
from patent_spark.plans import exam as jobs


def _pairs(spark, codes, dates=None):
    base = dt.date(2020, 1, 1)
    rows = [("app", i + 1, (dates[i] if dates else base + dt.timedelta(days=i)), c) for i, c in enumerate(codes)]
    ev = spark.createDataFrame(rows, "application_number string, position int, event_date date, event_code string")
    out = timeline.event_spans(ev).filter(F.col("span") == "Examiner to Action")
    n = len(codes)
    return sorted((n - r["start"] + 1, n - r["end"] + 1) for r in out.collect())


@pytest.mark.parametrize("codes,want", [
    (["FWDX", "FWDX", "CTNF", "CTFR"], [(1, 3), (2, 4)]),
    (["FWDX", "FWDX", "CTNF"], [(1, 3)]),
    (["FWDX", "DOCK", "CTNF"], []),
    (["CTNF", "FWDX", "A...", "FWDX", "N/=."], [(4, 5)]),
    (["CTNF", "FWDX", "CTNF"], [(2, 3)]),
])
def test_span_pairing_edge_cases(spark, codes, want):
    assert _pairs(spark, codes) == want


def test_same_day_keeps_stored_order(spark):
    d = dt.date(2020, 1, 1)
    assert _pairs(spark, ["CTNF", "FWDX"], [d, d]) == []


def test_single_span_five_days(spark):
    rows = [("a", 1, dt.date(2020, 1, 15), "FWDX"), ("a", 2, dt.date(2020, 1, 20), "CTNF")]
    ev = spark.createDataFrame(rows, "application_number string, position int, event_date date, event_code string")
    out = timeline.event_spans(ev).collect()
    assert [(r["span"], r["start"], r["end"], r["days"]) for r in out] == [("Examiner to Action", 2, 1, 5)]


def _queue(codes, span):
    """Plain loop over the timeline, the rule as stated: each start takes the first later end before its barrier."""
    import re
    pos = {k: [i for i, c in enumerate(codes) if c is not None and re.search(p, c)]
           for k, p in (("start", span.start), ("end", span.end), ("before", span.before))}
    out, current = [], -1
    for p in pos["start"]:
        b = next((x for x in pos["before"] if x > p), 10 ** 9)
        e = [x for x in pos["end"] if x > current and x > p and x < b]
        if e:
            current = e[0]
            out.append((p, current))
    return out


def test_window_pairing_equals_loop_on_random_timelines(spark):
    import random
    rnd = random.Random(7)
    alphabet = ["FWDX", "CTNF", "CTFR", "DOCK", "A...", "PGPC", "OIPE", "EX.R", "N/=.", "PG-ISSUE", None]
    rows, expected = [], set()
    for a in range(300):
        codes = [rnd.choice(alphabet) for _ in range(rnd.randint(1, 14))]
        for i, c in enumerate(codes):
            rows.append((f"a{a}", i + 1, dt.date(2020, 1, 1) + dt.timedelta(days=i), c))
        for s in timeline.DEFAULT_SPANS:
            for p, e in _queue(codes, s):
                expected.add((f"a{a}", s.name, p, e))
    ev = spark.createDataFrame(rows, "application_number string, position int, event_date date, event_code string")
    n = {r[0]: r[1] for r in ev.groupBy("application_number").count().collect()}
    got = {(r["application_number"], r["span"], n[r["application_number"]] - r["start"],
            n[r["application_number"]] - r["end"]) for r in timeline.event_spans(ev).collect()}
    assert got == expected


def test_ingest_matches_sql(spark, odd_dir):
    assert_same(jobs.exam_record_ingest(spark, odd_dir), odd_dir, jobs.EXAM_RECORD_INGEST_SQL)


def test_head_cycle_matches_sql(spark, mid_dir):
    assert_same(jobs.head_cycle_days(spark, mid_dir), mid_dir, jobs.HEAD_CYCLE_DAYS_SQL)


def test_pending_matches_sql(spark, odd_dir):
    assert_same(jobs.pending_exam_records(spark, odd_dir), odd_dir, jobs.PENDING_EXAM_RECORDS_SQL)


def test_timing_summary_one_row_per_application(spark, odd_dir):
    t = jobs.application_timing_summary(spark, odd_dir)
    apps = jobs.current(spark, odd_dir).count()
    assert t.count() == apps == t.select("application_number").distinct().count()


def test_application_inventors_keeps_applications_without_inventors(spark, odd_dir):
    rows = jobs.build_application_inventors(spark, odd_dir)
    apps = jobs.current(spark, odd_dir).select("application_number").distinct().count()
    assert rows.select("application_number").distinct().count() == apps
    assert rows.filter("position = 0 and first_name is not null").count() == 0


def test_other_exam_jobs_run(spark, small_dir):
    for job in (jobs.exam_event_table, jobs.event_spans, jobs.inventors_from_exam_records, jobs.grouped_export,
                jobs.numeric_summary, jobs.timing_correlation_matrix, jobs.approx_first_action_quantiles,
                jobs.min_match_search):
        job(spark, small_dir).collect()


def test_correlation_matrix_equals_numpy(spark, mid_dir):
    import math

    import numpy as np
    summ = jobs.build_timing_summary(spark, mid_dir).toPandas()
    got = {(r.x, r.y): (r.n, r.r) for r in jobs.timing_correlation_matrix(spark, mid_dir).collect()}
    cols = ["initial_classification_days", "art_unit_days", "first_action_days", "mean_action_days", "rounds"]
    for x in cols:
        for y in cols:
            d = summ[list(dict.fromkeys([x, y]))].dropna().astype(float)
            a, b = d[x].to_numpy(), d[y].to_numpy()
            want = None if len(d) < 2 or a.std() == 0 or b.std() == 0 else float(np.corrcoef(a, b)[0, 1])
            n, r = got[(x, y)]
            assert n == len(d)
            assert (r is None and want is None) or math.isclose(r, want, abs_tol=1e-9), (x, y, r, want)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_spans_and_summary_match_sql(spark, which):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(jobs.event_spans(spark, d), d, jobs.EVENT_SPANS_SQL)
    assert_same(jobs.application_timing_summary(spark, d), d, jobs.APPLICATION_TIMING_SUMMARY_SQL)
