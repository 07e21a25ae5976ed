"""Test that jobs spread hot keys across tasks and avoid unscalable plan operators.

All jobs run on skewed tables: one vehicle, one set of duplicates and one file each account for a
third of the rows, and one transit line and one stop pair for even more. A dense group of vehicles
also shares a single location.
"""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tardigrid import catalog
from tests.event_log import NUM_TASKS, ExecutionMetrics, label, collect_metrics
from tests.samples import (
    make_archive_rows,
    make_capture_rows,
    make_feed_rows,
    report,
    write_tables,
)

REPORTS_PER_GROUP = 12_000
DENSE_GROUP_SIZE = 1_500
DENSE_GROUP_PAIRS = DENSE_GROUP_SIZE * (DENSE_GROUP_SIZE - 1) // 2
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def write_skewed_tables(data_dir: Path) -> str:
    def make_moving_report(
        vehicle_id: str, offset_ms: int, step: int, **overrides
    ) -> dict:
        lat = 38 + step / 10_000
        delay = float(step % 7 - 2)
        return report(
            vehicle_id,
            offset_ms,
            vtype=5,
            bearing=0.0,
            lat=lat,
            delay=delay,
            **overrides,
        )

    hot_key_reports = [
        make_moving_report("hot", 7001 * step, step, laststopid=step % 2)
        for step in range(REPORTS_PER_GROUP)
    ]
    duplicates = [make_moving_report("stuck", 0, 5)] * REPORTS_PER_GROUP
    uniform_reports = [
        make_moving_report(
            str(vehicle),
            600_000 * (vehicle - 60) + 10_000 * step,
            step,
            laststopid=step // 20,
        )
        | {"lineid": vehicle % 9}
        for vehicle in range(REPORTS_PER_GROUP // 100)
        for step in range(100)
    ]
    dense_group = [
        make_moving_report(f"parked{vehicle}", 0, 0)
        for vehicle in range(DENSE_GROUP_SIZE)
    ]
    reports = sorted(
        hot_key_reports + duplicates + uniform_reports + dense_group,
        key=lambda record: record["lastupdate"],
    )
    lines = make_capture_rows(reports)
    for line in lines[REPORTS_PER_GROUP:]:
        line["file_name"] = f"{line['line_no'] % 20}.json"
    return write_tables(
        data_dir,
        reports=make_archive_rows(reports),
        feed_lines=make_feed_rows(reports),
        capture_lines=lines,
    )


def run_job(data_dir: str, spark: SparkSession, name: str) -> None:
    label(spark, name)
    catalog.jobs()[name](spark, data_dir).write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module")
def observed(request, tmp_path_factory) -> dict[str, ExecutionMetrics]:
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected_tests})
    job_runner = partial(
        run_job, write_skewed_tables(tmp_path_factory.mktemp("lopsided"))
    )
    return collect_metrics(job_runner, job_names, tmp_path_factory.mktemp("events"))


@pytest.mark.parametrize("name", catalog.jobs())
def test_rows_are_balanced_across_tasks(observed, name):
    metrics = observed[name]
    # vehicle_bunching outputs every pair in the dense group, so allow each task an even share.
    output_rows_per_task = (
        DENSE_GROUP_PAIRS / NUM_TASKS if name == "vehicle_bunching" else 0
    )
    assert max(metrics.rows_received) < output_rows_per_task + REPORTS_PER_GROUP / 2
    assert max(metrics.rows_written) < DENSE_GROUP_PAIRS / 4
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in metrics.plans
        if operator in plan
    ]


@pytest.mark.parametrize("name", catalog.jobs())
def test_only_report_history_has_skewed_shuffle_bytes(observed, name):
    """Check reads larger than the hot key's 13-digit timestamps combined, which excludes range-boundary samples."""
    large_shuffles = [
        sizes
        for sizes in observed[name].bytes_received.values()
        if max(sizes) > 13 * REPORTS_PER_GROUP
    ]
    assert any(max(sizes) > sum(sizes) / 3 for sizes in large_shuffles) == (
        name == "report_history"
    )


@pytest.mark.parametrize("name", ["vehicle_trips", "conflicting_reports"])
def test_reports_are_shuffled_about_once(observed, name):
    assert sum(observed[name].rows_received) < 1.2 * (
        3 * REPORTS_PER_GROUP + DENSE_GROUP_SIZE
    )


@pytest.mark.parametrize("name", ["stream_capture_ingest"])
def test_capture_ingest_does_not_shuffle_or_cache_lines(observed, name):
    assert sum(observed[name].rows_received) < REPORTS_PER_GROUP / 10
    assert not [plan for plan in observed[name].plans if "InMemoryRelation" in plan]
