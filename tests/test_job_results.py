"""Test each batch job against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from demandcast.jobs import JOBS
from demandcast.statements import load_statement, list_statement_names
from tests.compare import assert_same_rows, run_sql

BATCH_JOBS = [name for name in JOBS if not name.startswith("stream_")]
JOBS_WITH_SQL = [name for name in BATCH_JOBS if name in list_statement_names()]
JOBS_WITHOUT_SQL = [name for name in BATCH_JOBS if name not in JOBS_WITH_SQL]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(spark, medium_dir, odd_dir, empty_dir, name):
    data_dirs = [medium_dir, odd_dir, empty_dir]
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(lambda data_dir: JOBS[name](spark, data_dir).toArrow(), data_dirs)
        )
    for data_dir, result in zip(data_dirs, results):
        assert result.num_rows or data_dir == empty_dir
        assert_same_rows(result, run_sql(load_statement(name), data_dir))
