"""Boundary tests for each rule, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tardigrid import catalog
from tardigrid.plans.retention import RetentionPolicy, ArchiveTable
from tardigrid.sources.tables import read_raw_archive
from tests.comparison import assert_rows_equal
from tests.samples import (
    MIDNIGHT_MS,
    NAN,
    make_archive_rows,
    make_feed_rows,
    report,
    write_tables,
)

DAY_MS = 86_400_000


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given reports and selects the given columns.

    Columns listed in `time_cols` are converted to millisecond offsets from `MIDNIGHT_MS`.
    """

    def run_job(job_name, reports, *columns, time_cols=()):
        feed_rows = make_feed_rows(
            record for record in reports if record["lastupdate"].isdigit()
        )
        data = write_tables(
            tmp_path, reports=make_archive_rows(reports), feed_lines=feed_rows
        )
        select_exprs = [
            f"{column} - {MIDNIGHT_MS}" if column in time_cols else column
            for column in columns
        ]
        return catalog.jobs()[job_name](spark, data).selectExpr(*select_exprs)

    return run_job


def make_arrival_reports(vehicle_id: str, arrival_ms: int, **overrides) -> list[dict]:
    """Build two reports for a vehicle that arrives at stop 2 at the given time."""
    return [
        report(vehicle_id, arrival_ms - 1, laststopid=1),
        report(vehicle_id, arrival_ms, laststopid=2, **overrides),
    ]


def test_delay_episode_splits_on_gap_over_three_minutes(run):
    delays = {
        0: 1.0,
        90_000: None,
        180_000: 4.0,
        360_001: 2.0,
        540_001: 0.0,
        900_000: 3.0,
    }
    reports = [report(at=offset_ms, delay=delay) for offset_ms, delay in delays.items()]
    reports += [report(at=1_080_001, delay=0.0), report(at=0, delay=9.0)]
    time_cols = ("start_time", "end_time")
    metric_cols = ("report_count", "peak_delay", "recovered")
    assert_rows_equal(
        run("delay_episodes", reports, *time_cols, *metric_cols, time_cols=time_cols),
        [
            (0, 180_000, 2, 9.0, False),
            (360_001, 360_001, 1, 2.0, True),
            (900_000, 900_000, 1, 3.0, False),
        ],
    )


def test_trip_ends_on_destination_change_or_reporting_gap(run):
    reports = [
        report(at=800_000, delay=None, laststopid=1),
        report(at=890_000, lineid=None, laststopid=5),
        report(at=980_000, delay=2.0, laststopid=2),
        report(at=990_000, delay=3.0, laststopid=1),
        report(at=990_001, delay=4.0, laststopid=None, finalstopid=7),
        report(at=1_170_002, delay=5.0, finalstopid=7),
    ]
    columns = ("finalstopid", "start_delay", "end_delay", "report_count", "stop_count")
    assert_rows_equal(
        run("vehicle_trips", reports, "start_time", *columns, time_cols=["start_time"]),
        [
            (800_000, 199, None, 3.0, 3, 2),
            (990_001, 7, 4.0, 4.0, 1, 0),
            (1_170_002, 7, 5.0, 5.0, 1, 1),
        ],
    )


@pytest.mark.parametrize("stuck", [0, 2_000])
def test_conflict_detection_is_consistent_for_normal_and_skewed_chunks(
    spark, tmp_path, stuck
):
    null_fields = {"bearing": None, "delay": None, "laststopid": None}
    version_groups = [
        [{}] * (2 + stuck) + [{"delay": 2.0}],
        [{}, {}, {"delay": -0.0}, {"delay": 5.0, "isinactive": "true"}, {"lineid": 2}],
        [{"delay": None}, {"delay": NAN}],
        [{"delay": None}, {"delay": 3.0}],
        [
            null_fields,
            null_fields,
            null_fields | {"bearing": 0.0},
            null_fields | {"laststopid": 0},
        ],
        [{"id": None}, {"id": None, "delay": 1.0}],
        [{"lastupdate": None}, {"lastupdate": "soon", "delay": 1.0}],
    ]
    reports = [
        report(at=i, **overrides)
        for i, versions in enumerate(version_groups)
        for overrides in versions
    ]
    archive_rows = make_archive_rows(
        reports + [report(f"quiet{i}") for i in range(3_000)]
    )
    data = write_tables(tmp_path, reports=archive_rows + archive_rows[::2])
    assert_rows_equal(
        catalog.jobs()["conflicting_reports"](spark, data),
        [
            ("1", MIDNIGHT_MS, 2, 3 + stuck, 0.0, 2.0),
            ("1", MIDNIGHT_MS + 3, 2, 2, 3.0, 3.0),
            ("1", MIDNIGHT_MS + 4, 3, 4, None, None),
        ],
    )


def test_headways_are_computed_per_day_and_use_lower_median(run):
    arrivals = {"a": -1, "b": 0, "c": 0, "d": 10, "e": 40, "f": 2_000_040}
    reports = [
        record
        for vehicle_id, ts in arrivals.items()
        for record in make_arrival_reports(vehicle_id, ts)
    ]
    reports += [
        report("silent", 0, laststopid=1),
        report("silent", 180_001, laststopid=2),
    ]
    headway_cols = [f"{stat}_headway_ms" for stat in ("min", "median", "max")]
    assert_rows_equal(
        run(
            "stop_headways",
            reports,
            "laststopid",
            "event_date",
            "arrival_count",
            *headway_cols,
        ),
        [(2, date(2025, 3, 8), 5, 0, 10, 2_000_000)],
    )


def test_outage_requires_gap_over_three_minutes_after_active_report(run):
    reports = [
        report(at=0),
        report(at=180_000, laststopid=None),
        report(at=360_001, laststopid=7, isinactive="true"),
        report(at=9_000_000),
    ]
    columns = ("silent_from", "silent_ms", "stop_before", "stop_after")
    assert_rows_equal(
        run("reporting_outages", reports, *columns, time_cols=["silent_from"]),
        [(180_000, 180_001, None, 7)],
    )


def test_timeline_uses_latest_report_per_vehicle_under_three_minutes_old(run):
    events = [("a", 0, 4.0), ("b", 1, -1.0), ("b", 20_000, None)]
    reports = [
        report(vehicle_id, offset_ms, delay=delay)
        for vehicle_id, offset_ms, delay in events
    ]
    columns = ("as_of", "vehicle_count", "delayed_count", "average_delay")
    assert_rows_equal(
        run("avg_delay_timeline", reports, *columns, time_cols=["as_of"]),
        [
            (0, 1, 1, 4.0),
            (10_000, 2, 1, 1.5),
            *((as_of, 2, 1, 4.0) for as_of in range(20_000, 180_000, 10_000)),
            (180_000, 1, 0, None),
            (190_000, 1, 0, None),
        ],
    )


def test_only_a_newer_report_raises_or_clears_an_alert(run):
    events = [
        (0, 0.0),
        (10, 0.5),
        (10, 0.0),
        (5, 0.0),
        (30, None),
        (20, 2.0),
        (21, 0.0),
        (22, 1.0),
    ]
    reports = [report(at=offset_ms, delay=delay) for offset_ms, delay in events]
    assert_rows_equal(
        run("stream_delay_alerts", reports, "message_id", "kind", "delay"),
        [(1, "raised", 0.5), (6, "cleared", 0.0), (7, "raised", 1.0)],
    )


def test_clock_offsets_exclude_inactive_vehicles(spark, tmp_path):
    inactive_report = report("parked", 3_600_000, isinactive="true")
    feed_rows = make_feed_rows(
        [report("sound", -180_000), report("behind", -3_600_000), inactive_report]
    )
    midnight_rows = [row | {"received_at": MIDNIGHT_MS * 1000} for row in feed_rows]
    data = write_tables(tmp_path, feed_lines=midnight_rows)
    assert_rows_equal(
        catalog.jobs()["vehicle_clock_offsets"](spark, data),
        [("behind", 1, 3_600_000, True), ("sound", 1, 180_000, False)],
    )


def test_transfer_window_is_zero_to_thirty_minutes_inclusive(run):
    arrivals = [
        (1, -1),
        (1, 0),
        (1, 1_799_990),
        (1, 1_799_995),
        (1, 1_800_000),
        (2, 1_800_000),
    ]
    arrivals += [(3, DAY_MS), (None, 5)]
    reports = [
        record
        for vehicle_id, (line_id, arrival_ms) in enumerate(arrivals)
        for record in make_arrival_reports(str(vehicle_id), arrival_ms, lineid=line_id)
    ]
    assert_rows_equal(
        run("transfer_waits", reports, "*"),
        [
            (2, 1, 2, 5, 4, 5, 1_800_000),
            (2, 2, 1, 1, 1, 0, 0),
            (2, 1, 3, 5, 0, None, None),
            (2, 2, 3, 1, 0, None, None),
            (2, 3, 1, 1, 0, None, None),
            (2, 3, 2, 1, 0, None, None),
        ],
    )


RETENTION_REPORTS = [
    report("now", 0),
    report("parked", 5 * DAY_MS, isinactive="true"),
    report("parked", -DAY_MS, isinactive="true"),
    report("parked", -DAY_MS - 1, isinactive="true"),
    report("parked", lastupdate="soon"),
    *(report(None, -3 * DAY_MS + offset_ms) for offset_ms in (9, 9, 8, 7)),
    *(report(None, -3 * DAY_MS + offset_ms, vtype=5) for offset_ms in (7, 6)),
]


def test_retention_keeps_two_latest_timestamps_and_latest_train_report(run):
    reasons = {0: "recent", 1: "recent", 2: "recent", 4: "undated", 9: "train"}
    reasons |= dict.fromkeys((5, 6, 7), "latest")
    assert_rows_equal(
        run("archive_retention", RETENTION_REPORTS, "report_id", "reason"),
        list(reasons.items()),
    )


@pytest.mark.parametrize("same_run", [True, False])
def test_retention_rewrites_only_partitions_with_expired_rows(
    spark, tmp_path, same_run
):
    def list_parquet_files() -> set:
        return set((tmp_path / "table").glob("*/*/*.parquet"))

    reports_df = read_raw_archive(
        spark, write_tables(tmp_path, reports=make_archive_rows(RETENTION_REPORTS))
    )
    archive = ArchiveTable(spark, str(tmp_path / "table"))
    archive.load(reports_df)
    files_before = list_parquet_files()
    archive = archive if same_run else ArchiveTable(spark, str(tmp_path / "table"))
    assert archive.expire(RetentionPolicy(archive.table.read())) == 3

    files_after = list_parquet_files()
    vacuumed_partitions = (
        {"event_date=2025-03-05", "event_date=2025-03-06"} if same_run else set()
    )
    assert {
        file.parts[-3] for file in files_before - files_after
    } == vacuumed_partitions
    assert {file.parts[-3] for file in files_after - files_before} == {
        "event_date=2025-03-05"
    }
    assert len(archive.table.superseded()) == 2 - len(vacuumed_partitions)
    archive.load(reports_df)
    assert archive.expire(RetentionPolicy(archive.table.read())) == 0
    assert list_parquet_files() == files_after
    assert archive.table.read().columns == [*reports_df.columns, "event_date"]
