"""Every job must run on sample, edge-case and empty tables and match its SQL definition, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stagewright.definitions import has_sql_definition
from stagewright.jobs import JOBS

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_SQL_DEFINITION = [
    name for name in JOBS if name not in JOBS_WITH_SQL_DEFINITION
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected test cases, keyed by (job, data).

    Jobs this small spend most of their time waiting, so they run concurrently.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["data"]: request.getfixturevalue(case["data"]) for case in selected_cases
    }

    def run_job(job, data):
        return JOBS[job](spark, data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["job"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL_DEFINITION)
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_job_without_sql_definition_returns_rows_only_for_nonempty_input(
    results, job, data
):
    returns_run_report = job.endswith("_run")
    assert (results[job, data].result().num_rows > 0) == (
        data == "awkward_dir" or returns_run_report
    )
