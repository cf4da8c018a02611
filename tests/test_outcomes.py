"""Examination outcomes against reference queries, and hand-checked small cases."""

import os

import pytest

from conftest import assert_same
from patent_spark.plans import outcomes, reports

CASES = [
    (outcomes.art_unit_backlog, outcomes.ART_UNIT_BACKLOG_SQL),
    (outcomes.decision_waiting_curve, outcomes.DECISION_WAITING_CURVE_SQL),
    (outcomes.examiner_leniency, outcomes.EXAMINER_LENIENCY_SQL),
    (outcomes.rejection_outcomes, outcomes.REJECTION_OUTCOMES_SQL),
    (outcomes.applicant_group_outcomes, outcomes.APPLICANT_GROUP_OUTCOMES_SQL),
    (reports.search_set_profile, reports.SEARCH_SET_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    found = job(spark, data_dir)
    assert found.count() > 0
    assert_same(found, data_dir, sql)


def test_a_backlog_is_what_came_in_less_what_was_acted_on(spark, mid_dir):
    waiting = {}
    for row in outcomes.art_unit_backlog(spark, mid_dir).orderBy("art_unit", "month").collect():
        assert row.n_waiting == waiting.get(row.art_unit, 0) + row.n_filed - row.n_acted
        assert (row.mean_wait_days is None) == (row.n_waiting == 0)
        waiting[row.art_unit] = row.n_waiting
