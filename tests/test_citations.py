import os

import pytest

from conftest import assert_same
from patent_spark.plans import citations, cohorts

CASES = [(citations.citation_impact, citations.CITATION_IMPACT_SQL), (cohorts.patent_metrics, cohorts.PATENT_METRICS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same(job(spark, data_dir), data_dir, sql)
