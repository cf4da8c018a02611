"""Reports against reference queries for the columns that SQL can state, and against plain loops for the rest."""

import os
from collections import defaultdict

import numpy as np
import pytest

from conftest import assert_same
from patent_spark.plans import pages, reports, search


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_class_gaps(spark, data_dir):
    found = reports.class_gap_report(spark, data_dir)
    assert_same(found.drop("title"), data_dir, reports.CLASS_GAP_REPORT_SQL)
    titles = defaultdict(set)
    for row in pages.class_schedules(spark, data_dir).collect():
        titles[row["class"]].add(row.description)
    assert {row.class_id: row.title for row in found.collect()} == {row.class_id: min(titles[row.class_id], default=None) for row in found.collect()}


def test_examiner_timings(spark, data_dir):
    found = reports.examiner_timing_report(spark, data_dir)
    assert_same(found.drop("name"), data_dir, reports.EXAMINER_TIMING_REPORT_SQL)
    assert found.filter("name is not null").count() > 0


def test_seed_study(spark, data_dir, tmp_path):
    found = reports.seed_study_applications(spark, data_dir, str(tmp_path))
    assert_same(found.drop("guid_norm", "abstract_tagged"), data_dir, reports.SEED_STUDY_APPLICATIONS_SQL)
    texts = {row.guid_norm: row.abstract_tagged for row in search.documents(spark, data_dir).collect()}
    rows = found.collect()
    assert all(row.abstract_tagged == texts[row.guid_norm] for row in rows if row.guid_norm)
    assert {row.application_number for row in spark.read.parquet(str(tmp_path / "records_to_fetch")).collect()} == {row.application_number for row in rows if not row.has_record}
    assert not {row.guid for row in spark.read.parquet(str(tmp_path / "documents_to_fetch")).collect()} & set(texts)
