"""Compare job results with their reference SQL or row-by-row reference implementation."""

from tests.support.concurrent import parametrize_concurrently
from tests.support.odd_data import EdgeCaseData, write_rows
from tests.support.row_by_row import EXACT_RESULT_JOBS, assert_matches_reference
from tests.support.settings import LOW_SKEW_THRESHOLD_CONF, sample_dir
from tidetable.jobs.catalog import all_jobs
from tidetable.session import overridden

JOBS = all_jobs()
EDGE_CASE_DATA = EdgeCaseData(late=True)


@parametrize_concurrently(EXACT_RESULT_JOBS)
def test_sample_data(spark, folder, name):
    assert_matches_reference(name, JOBS[name](spark, sample_dir()), sample_dir())


@parametrize_concurrently(EXACT_RESULT_JOBS)
def test_edge_cases_with_skew_splitting(spark, folder, name):
    data_dir = EDGE_CASE_DATA.write(folder)
    with overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        assert_matches_reference(name, JOBS[name](spark, data_dir), data_dir)


@parametrize_concurrently(JOBS)
def test_empty_input(spark, folder, name):
    for dataset in EDGE_CASE_DATA.rows:
        write_rows(folder, dataset, [])
    result = JOBS[name](spark, str(folder))
    if name in EXACT_RESULT_JOBS:
        assert_matches_reference(name, result, folder)
    else:
        assert result.isEmpty()
