"""Tests that trigger cost scales with the vehicles in the micro-batch, not total state size."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tardigrid import catalog
from tests.event_log import ExecutionMetrics, label, collect_metrics
from tests.samples import make_feed_rows, report, write_rows

FLEET_SIZE = 20_000
JOBS = [
    "stream_delay_alerts",
    "stream_sliding_delay",
    "stream_top_delayed_per_trigger",
    "stream_train_board_updates",
    "stream_vehicle_state",
]


def run_initial_load_then_increment(
    folder: Path, spark: SparkSession, name: str
) -> None:
    fleet_reports = [
        report(str(i), vtype=5, delay=1.0, lineid=i) for i in range(FLEET_SIZE)
    ]
    lines = make_feed_rows([*fleet_reports, report("7", 20_000, vtype=5)])
    for run_label, rows in (("fleet", lines[:-1]), (name, lines[-1:])):
        write_rows(
            folder / name / f"feed_lines.parquet/{run_label}.parquet",
            "feed_lines",
            rows,
        )
        label(spark, run_label)
        catalog.jobs()[name](spark, str(folder / name), str(folder / name / "output"))


@pytest.fixture(scope="module")
def observed(tmp_path_factory) -> dict[str, ExecutionMetrics]:
    run_job = partial(run_initial_load_then_increment, tmp_path_factory.mktemp("fleet"))
    return collect_metrics(run_job, JOBS, tmp_path_factory.mktemp("events"))


@pytest.mark.parametrize("name", JOBS)
def test_single_row_increment_does_not_rewrite_full_state(observed, name):
    assert sum(observed["fleet"].rows_written) > len(JOBS) * FLEET_SIZE
    assert 0 < sum(observed[name].rows_written) < FLEET_SIZE / 50
