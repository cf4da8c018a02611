import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from patent_spark.plans import cohorts as jobs

CASES = [
    (jobs.primary_assignee, jobs.PRIMARY_ASSIGNEE_SQL),
    (jobs.recent_inventor_histories, jobs.RECENT_INVENTOR_HISTORIES_SQL),
    (jobs.repeat_inventors, jobs.REPEAT_INVENTORS_SQL),
    (jobs.last_known_location, jobs.LAST_KNOWN_LOCATION_SQL),
    (jobs.inventor_rollup, jobs.INVENTOR_ROLLUP_SQL),
    (jobs.assignee_rollup, jobs.ASSIGNEE_ROLLUP_SQL),
    (jobs.patent_metrics, jobs.PATENT_METRICS_SQL),
    (jobs.cohort_counts, jobs.COHORT_COUNTS_SQL),
    (jobs.new_entrants_by_year, jobs.NEW_ENTRANTS_BY_YEAR_SQL),
    (jobs.location_cleanup, jobs.LOCATION_CLEANUP_SQL),
    (jobs.name_dictionary_scores, jobs.NAME_DICTIONARY_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_facts_written_and_keyed(spark, odd_dir):
    facts = jobs.inventor_patent_facts(spark, odd_dir)
    assert facts.count() == facts.select("patent_id", "inventor_id").distinct().count()
    assert facts.filter(F.col("country").isNull()).count() == 0
    assert facts.filter(F.length("county_fips") < 5).count() == 0


def test_name_key_rules(spark):
    from patent_spark.functions.columns import name_key
    rows = [("J. Ann",), ("Ann J.",), ("Dr. Jo",), ("ANN  ",), (None,), ("mary-jo smith",)]
    got = [r[0] for r in spark.createDataFrame(rows, "n string").select(name_key("n")).collect()]
    assert got == ["Ann", "Ann", "Jo", "Ann", "", "Mary-jo"]


def test_cumulative_profile_runs_to_k(spark, small_dir):
    out = jobs.cumulative_class_profile(spark, small_dir, k=5)
    per_country = out.groupBy("country").count().collect()
    assert per_country and all(r["count"] <= 5 for r in per_country)


def test_distinct_partners_exact_with_large_teams(spark, mid_dir):
    from patent_spark.operators.cohorts import distinct_partners
    links = spark.read.parquet(f"{mid_dir}/patent_inventor.parquet").select("patent_id", "inventor_id").distinct()
    # A made-up team whose members need more than one bitmap.
    team = spark.range(40_000).select(F.lit("large").alias("patent_id"), F.concat(F.lit("i"), "id").alias("inventor_id"))
    links = links.union(team).union(links.limit(1).select(F.lit("large"), "inventor_id"))
    rows = links.collect()
    teams = {}
    for r in rows:
        teams.setdefault(r.patent_id, set()).add(r.inventor_id)
    docs = {}
    for r in rows:
        docs.setdefault(r.inventor_id, []).append(r.patent_id)
    want = {k: len(teams[held[0]].union(*(teams[doc] for doc in held[1:]))) - 1 if len(held) > 1 else len(teams[held[0]]) - 1 for k, held in docs.items()}
    assert {r.inventor_id: r.n_partners for r in distinct_partners(links).collect()} == want


def test_distinct_partners_combines_short_rows_without_sorting(spark):
    from patent_spark.operators.cohorts import distinct_partners
    links = spark.createDataFrame([("p1", "a"), ("p1", "b"), ("p2", "a"), ("p2", "c"), ("p2", "b"), ("p3", "d")], "patent_id string, inventor_id string")
    partners = distinct_partners(links)
    assert {r.inventor_id: r.n_partners for r in partners.collect()} == {"a": 2, "b": 2, "c": 2, "d": 0}
    plan = partners._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
