"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tests.samples import generate_dirty_tables, write_tables
from tests.sessions import create_job_thread_pool, build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(
        {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory) -> str:
    """Create a small data directory of mostly ties, boundary cases and malformed values."""
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side(spark):
    """Yield a helper that runs ``run_case(session, **params)`` concurrently for all cases of a test.

    The helper returns the result for the current parametrized case.
    """
    pool, futures = create_job_thread_pool(spark), {}

    def get_result(request, run_case):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(
                    run_case, spark.newSession(), **case.callspec.params
                )
        return futures[request.node].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
