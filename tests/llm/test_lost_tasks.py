"""Test that corpus jobs return the same rows when each Python task fails once and is retried.

Failures are injected at the worst point: after a task has written its files and emitted all rows.
"""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tardigrid.llm.__main__ import JOBS
from tardigrid.llm.files import list_files
from tardigrid.llm.web_archives import convert_archives, read_archives
from tardigrid.scratch import resolve_output_path
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.test_web_archives import HTTP_RESPONSE_HEADER, record, make_version_block
from tests.sessions import create_job_thread_pool, build_local_session

JVM_ONLY_JOBS = ("exact-duplicates", "mix")

# Session config key for the directory where failing tasks write marker files.
TASK_FAILURES_KEY = "tardigrid.test.losses"


def fail_first_attempts(map_in_arrow):
    def patched_map_in_arrow(df: DataFrame, func, schema) -> DataFrame:
        marker_dir = df.sparkSession.conf.get(TASK_FAILURES_KEY, None)

        def run_and_inject_failure(batches):
            yield from func(batches)
            if marker_dir and TaskContext.get().attemptNumber() == 0:
                Path(marker_dir, str(TaskContext.get().taskAttemptId())).touch()
                raise ConnectionAbortedError("this loss is made up for the test")

        return map_in_arrow(df, run_and_inject_failure, schema)

    return patched_map_in_arrow


def run_with_and_without_failures(
    data_dir: str, folder: Path
) -> dict[tuple[str, bool], list]:
    spark_conf = {
        "spark.master": "local[8,2]",
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    spark = build_local_session(spark_conf)
    spark.sparkContext.setLogLevel("OFF")

    def convert_crawl(session: SparkSession, _: str) -> DataFrame:
        archive_files = list_files(session, str(folder / "crawl"), "*.arc")
        return read_archives(
            convert_archives(archive_files, resolve_output_path(session, None))
        ).drop("path")

    jobs = JOBS | {"convert-crawl": convert_crawl}

    def run_job(name: str, inject_failures: bool) -> list[tuple]:
        session = spark.newSession()
        if inject_failures:
            (folder / name).mkdir()
            session.conf.set(TASK_FAILURES_KEY, str(folder / name))
        return collect_sorted_rows(jobs[name](session, data_dir))

    cases = [
        (name, inject_failures) for inject_failures in (False, True) for name in jobs
    ]
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "mapInArrow", fail_first_attempts(dataframe_cls.mapInArrow)
    ):
        with create_job_thread_pool(spark) as thread_pool:
            results = dict(zip(cases, thread_pool.map(run_job, *zip(*cases))))
    spark.stop()
    return results


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    """Create a directory with a synthetic crawl of two ARC files that repeat one large page."""
    folder = tmp_path_factory.mktemp("losses")
    (folder / "crawl").mkdir()
    for version in (1, 2):
        page = record(
            f"http://a.test/{version}", HTTP_RESPONSE_HEADER + b"page " * 400, version
        )
        (folder / "crawl" / f"{version}.arc").write_bytes(
            make_version_block(version) + page * 2
        )
    return folder


@pytest.fixture(scope="module")
def outcomes(data_root, folder) -> dict[tuple[str, bool], list]:
    data_dir = str(data_root / "sf0.001")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as process_pool:
        return process_pool.submit(
            run_with_and_without_failures, data_dir, folder
        ).result()


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_change_results(outcomes, folder, name):
    assert any((folder / name).iterdir()) == (name not in JVM_ONLY_JOBS)
    assert outcomes[name, False]
    assert_rows_equal(outcomes[name, True], outcomes[name, False])
