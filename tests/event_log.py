"""Run jobs in a separate Spark application and collect task metrics from its event log."""

import json
import multiprocessing
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tests.sessions import create_job_thread_pool, build_local_session

NUM_TASKS = 16

_LABEL_PROPERTY = "tardigrid.test.label"


@dataclass
class ExecutionMetrics:
    """Physical plans and per-task metrics for one label. Shuffle bytes are grouped by stage."""

    plans: set[str] = field(default_factory=set)
    rows_received: list[int] = field(default_factory=list)
    bytes_received: dict[int, list[int]] = field(
        default_factory=lambda: defaultdict(list)
    )
    rows_written: list[int] = field(default_factory=list)


def label(spark: SparkSession, name: str) -> None:
    """Tag subsequent jobs from this thread, including streaming queries, with ``name``."""
    spark.sparkContext.setLocalProperty(_LABEL_PROPERTY, name)


def _run_application(
    work: Callable[[SparkSession, str], None], names: list[str], events: Path
) -> None:
    spark = build_local_session(
        {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(events),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.shuffle.compress": "false",
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    with create_job_thread_pool(spark) as thread_pool:
        list(thread_pool.map(lambda name: work(spark.newSession(), name), names))
    spark.stop()


def collect_metrics(
    work: Callable[[SparkSession, str], None], names: list[str], events: Path
) -> dict[str, ExecutionMetrics]:
    """Run ``work`` for each name with large-table query plans and return metrics by label."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as process_pool:
        process_pool.submit(_run_application, work, names, events).result()

    metrics_by_label = defaultdict(ExecutionMetrics)
    plans = {}
    metrics_by_stage = {}
    [log_path] = events.glob("local-*")
    with log_path.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"].endswith("SQLExecutionStart"):
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif event["Event"] == "SparkListenerJobStart":
                metrics = metrics_by_label[event["Properties"][_LABEL_PROPERTY]]
                metrics.plans.add(
                    plans.get(event["Properties"].get("spark.sql.execution.id"), "")
                )
                metrics_by_stage |= dict.fromkeys(event["Stage IDs"], metrics)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                metrics, task_metrics = (
                    metrics_by_stage[event["Stage ID"]],
                    event["Task Metrics"],
                )
                shuffle_read = task_metrics["Shuffle Read Metrics"]
                metrics.rows_received.append(shuffle_read["Total Records Read"])
                metrics.bytes_received[event["Stage ID"]].append(
                    shuffle_read["Local Bytes Read"]
                )
                metrics.rows_written.append(
                    task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                    + task_metrics["Output Metrics"]["Records Written"]
                )
    return dict(metrics_by_label)
