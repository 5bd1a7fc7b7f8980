"""Tests that each job with a reference SQL query matches the DuckDB result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loanbook.catalog import JOBS
from tests.helpers import (
    DST_TIME_ZONE,
    NO_BROADCASTS,
    SQL_FILES,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    settings,
)

# Run the edge-case book without broadcast joins, to mimic a large dataset, and in a DST time zone.
BOOKS = {
    "sample_book": {},
    "awkward_book": NO_BROADCASTS | DST_TIME_ZONE,
    "empty_book": {},
}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture(scope="module", params=BOOKS)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a comparison future per selected job on one book; each is small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def check_job(job: str) -> None:
        result_df = JOBS[job](spark, data_dir)
        plan = physical_plan(result_df)
        assert not [name for name in UNSCALABLE_OPERATORS if name in plan]
        assert_matches_sql(result_df, job, data_dir)

    with settings(spark, BOOKS[request.param]), ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(check_job, job)
            for job in SQL_FILES
            if job in selected_jobs
        }


@pytest.mark.parametrize(
    "actual", [[], [(1, 2.51)], [(1, None)], [(2, 2.5)], [(1, 2.5), (1, 2.5)]], ids=repr
)
def test_assert_same_rows_detects_mismatch(actual):
    with pytest.raises(AssertionError):
        assert_same_rows(actual, [(1, 2.5)])
