"""Tests for the per-trigger output and state retention of streaming jobs."""

import itertools
from queue import Queue

import pytest
from pyspark.sql.streaming import DataStreamWriter

from tardigrid import catalog
from tardigrid.plans.questions import QueryConfig
from tardigrid.sources.feeds import socket_feed, read_table_feed
from tardigrid.streaming import questions
from tardigrid.streaming.capture import Deduplicator
from tardigrid.streaming.questions import LiveQueryRunner
from tardigrid.streaming.vehicles import LiveFleet
from tardigrid.streaming.windows import VehicleSessions
from tests.comparison import assert_matches_sql, collect_sorted_rows, collect_rows
from tests.samples import MIDNIGHT_MS, make_feed_rows, report, write_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends reports to a feed table and returns it as a stream."""
    offsets = itertools.count(step=1000)

    def append_reports(*reports):
        offset = next(offsets)
        write_rows(
            tmp_path / "feed" / f"{offset}.parquet",
            "feed_lines",
            make_feed_rows(reports, offset),
        )
        return read_table_feed(spark, str(tmp_path / "feed"))

    return append_reports


@pytest.fixture
def watch(spark, deliver):
    """Return a function that runs one query mode and collects its output after each batch."""

    def run_batches(mode, *batches, **config):
        outputs = []
        runner = LiveQueryRunner(
            spark,
            [mode],
            None,
            QueryConfig(**config),
            lambda _, df: outputs.append(collect_rows(df)),
        )
        for batch in batches:
            runner.drain(deliver(*batch))
        return outputs

    return run_batches


def test_north_emits_only_new_rows(watch):
    first = report("a", bearing=0.0)
    second = report("b", bearing=45.0)
    assert watch("north", [first, first], [first, second]) == [
        [("a", 0.0, MIDNIGHT_MS)],
        [("b", 45.0, MIDNIGHT_MS)],
    ]


def test_north_deduplicates_within_short_retention_window(watch):
    first = report("a", bearing=0.0)
    second = report("b", 60_000, bearing=45.0)
    assert watch("north", [first, first], [second, first], remember_ms=120_000) == [
        [("a", 0.0, MIDNIGHT_MS)],
        [("b", 45.0, MIDNIGHT_MS + 60_000)],
    ]


def test_delayed3min_emits_full_sorted_result_as_cutoff_advances(watch):
    delayed = [report("a", 0, delay=1.0), report("b", 10_000, delay=1.0)]
    assert watch("delayed3min", delayed, [report("c", 180_000)]) == [
        [("b", MIDNIGHT_MS + 10_000), ("a", MIDNIGHT_MS)],
        [("b", MIDNIGHT_MS + 10_000)],
    ]


@pytest.mark.parametrize(
    ("clock", "average"), [("reports", 4.0), ("moving", None), ("start", 3.0)]
)
def test_clock_setting_determines_recency_cutoff(watch, clock, average):
    reports = [
        report("a", 0, delay=2.0),
        report("b", 200_000, delay=4.0),
        report("parked", 900_000, isinactive="true"),
    ]
    assert watch("avgdelay", reports, clock=clock) == [[(average,)]]


def test_started_queries_publish_results_in_background(spark, deliver):
    published = Queue()
    runner = LiveQueryRunner(
        spark,
        ["avgdelay", "avganntime"],
        viewer=lambda title, df: published.put(collect_sorted_rows(df)),
    )
    queries = runner.start(
        deliver(report(delay=9.0), report(at=7, delay=2.0)), "1 second"
    )
    try:
        outputs = [published.get(timeout=120) for _ in range(2)]
    finally:
        for query in queries:
            query.stop()
    assert sorted(outputs) == [[(2.0,)], [(7.0,)]]


def test_socket_feed_is_streaming_with_standard_schema(spark):
    lines_df = socket_feed(spark, "feed.invalid", 9999)
    assert lines_df.isStreaming
    assert dict(lines_df.dtypes) == {"value": "string", "received_at": "timestamp"}


def test_console_job_reads_given_address_with_ten_second_trigger(
    spark, deliver, monkeypatch, capsys
):
    """Replace the socket with a file stream and stop the job after its first trigger."""
    trains = [report(f"{i:0200d}", vtype=5) for i in range(1200)]
    calls = []
    original_trigger = DataStreamWriter.trigger

    def fake_socket_feed(session, host, port):
        calls.append((host, port))
        return deliver(*trains)

    def record_trigger(writer, **kwargs):
        calls.append(kwargs)
        return original_trigger(writer, **kwargs)

    def await_first_trigger(queries):
        [query] = queries
        while not query.lastProgress:
            query.awaitTermination(timeout=1)
        query.stop()

    monkeypatch.setattr(questions, "socket_feed", fake_socket_feed)
    monkeypatch.setattr(questions, "await_all", await_first_trigger)
    monkeypatch.setattr(DataStreamWriter, "trigger", record_trigger)
    questions.stream_socket_console_job(spark, "unused", address=("feed.invalid", 4711))

    assert calls == [("feed.invalid", 4711), {"processingTime": "10 seconds"}]
    title, *lines = capsys.readouterr().out.splitlines()
    header, *printed_ids = (
        line.split("|")[1].strip() for line in lines if line.startswith("|")
    )
    assert (title, header) == ("trains, batch 0", "id")
    assert len(set(printed_ids)) == 1000 and set(printed_ids) <= {
        train["id"] for train in trains
    }


def test_deduplicator_evicts_expired_state(spark, deliver):
    job = Deduplicator(spark)
    for hour in range(4):
        deduplicated_df = job.drain(deliver(*[report(at=hour * 3_600_000)] * 2))
    assert deduplicated_df.count() == 4
    assert spark.read.load(job.checkpoint.path, "statestore").count() == 2


def test_stale_report_does_not_reactivate_vehicle(spark, deliver):
    fleet = LiveFleet(spark)
    fleet.drain(deliver(report("silent"), report("gone", 190_000, isinactive="true")))
    fleet.drain(deliver(report("running", 200_000)))
    current_df = fleet.drain(deliver(report("gone", 185_000), report("silent", 10_000)))
    assert collect_sorted_rows(current_df.select("id")) == [("running",)]
    assert collect_sorted_rows(fleet.table.read().select("id")) == [
        ("gone",),
        ("running",),
    ]


def test_late_report_merges_two_sessions(spark, deliver):
    sessions = VehicleSessions(spark)
    assert sessions.drain(deliver(report(at=0), report(at=360_000))).count() == 2
    merged_df = sessions.drain(
        deliver(report(at=360_000), report(at=180_000, delay=2.0))
    )
    assert collect_sorted_rows(merged_df) == [
        ("1", MIDNIGHT_MS, MIDNIGHT_MS + 360_000, 4, 2.0)
    ]


def test_unordered_table_is_replayed_in_arrival_order(spark, rough_data):
    job = Deduplicator(spark)
    deduplicated_df = job.drain_in_order(rough_data, min_deliveries=3)
    assert job.last_committed_batch() == 2
    assert_matches_sql(
        deduplicated_df.toArrow(),
        rough_data,
        catalog.get_job_sql("stream_dedup_reports"),
    )
