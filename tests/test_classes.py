import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from patent_spark.operators.contrast import crosstab_percent
from patent_spark.plans import classes as jobs


def test_flagged_team_class_contrast_matches_sql(spark, mid_dir):
    assert_same(jobs.flagged_team_class_contrast(spark, mid_dir), mid_dir, jobs.FLAGGED_TEAM_CLASS_CONTRAST_SQL)


def test_flagged_team_class_contrast_odd(spark, odd_dir):
    assert_same(jobs.flagged_team_class_contrast(spark, odd_dir), odd_dir, jobs.FLAGGED_TEAM_CLASS_CONTRAST_SQL)


def test_team_flag_counts_matches_sql(spark, odd_dir):
    assert_same(jobs.team_flag_counts(spark, odd_dir), odd_dir, jobs.TEAM_FLAG_COUNTS_SQL)


def test_class_matrix_matches_sql(spark, odd_dir):
    assert_same(jobs.class_matrix(spark, odd_dir), odd_dir, jobs.CLASS_MATRIX_SQL)


def test_class_membership_matches_sql(spark, odd_dir):
    assert_same(jobs.class_membership(spark, odd_dir), odd_dir, jobs.CLASS_MEMBERSHIP_SQL)


def test_class_prevalence_contrast_matches_sql(spark, odd_dir):
    assert_same(jobs.class_prevalence_contrast(spark, odd_dir), odd_dir, jobs.CLASS_PREVALENCE_CONTRAST_SQL)


def test_crosstab_has_totals_of_its_own_for_every_year(spark):
    # made-up counts: (year, field, group)
    rows = [(2001, "x", "f")] * 3 + [(2001, "y", "f")] + [(2001, "y", "m")] * 2 + [(2002, "y", "f")] * 5
    df = spark.createDataFrame(rows, "year int, field string, grp string")
    cells = lambda **how: {tuple(row)[:-2]: tuple(row)[-2:] for row in crosstab_percent(df, "field", "grp", **how).collect()}
    assert cells(by=["year"]) == {(2001, "x", "f"): (3, 75.0), (2001, "y", "f"): (1, 25.0), (2001, "y", "m"): (2, 100.0), (2002, "y", "f"): (5, 100.0)}
    assert cells(by=["year"], normalize="row")[2001, "y", "m"] == (2, pytest.approx(200 / 3))
    assert cells()["x", "f"] == (3, pytest.approx(100 / 3))
