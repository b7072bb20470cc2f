from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeloom.ground_segment.catalog import all_jobs
from tests.ground_segment.odd_tables import write_empty_tables, write_edge_case_tables

JOBS = all_jobs()


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    """Map each dataset name to its directory of input tables."""
    sample_dir = data_root / "sf0.001"
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(sample_dir, edge_case_dir)
    write_empty_tables(sample_dir, empty_dir)
    return {"given": sample_dir, "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the jobs the selected tests need. Small jobs mostly wait, so they run concurrently."""

    def run_job(job, data):
        return JOBS[job](spark, str(folders[data])).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        key: pool.submit(run_job, *key)
        for key in dict.fromkeys(
            (params["job"], params["data"]) for params in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, job, data):
    """Return the job's output for the dataset as an Arrow table."""
    return results[job, data].result()
