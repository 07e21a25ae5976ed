"""Tests for the six query modes, using inputs small enough to verify by hand."""

import pytest

from tardigrid import catalog
from tardigrid.plans.questions import (
    MODES,
    QueryConfig,
    query_captures,
    archive_run_modes_job,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows, collect_rows
from tests.samples import (
    MIDNIGHT_MS,
    make_capture_rows,
    report,
    generate_dirty_tables,
    write_capture_file,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(mode, reports, **config):
        write_capture_file(
            tmp_path / "a.json", reports[::2], more=["", "{made-up garbage"]
        )
        write_capture_file(tmp_path / "later" / "b.json", reports[1::2])
        return query_captures(spark, str(tmp_path), [mode], QueryConfig(**config))[mode]

    return run_query


def test_north_uses_inclusive_bounds_and_removes_duplicates(answer):
    bearings = (0.0, 45.0, 45.0, 45.1, 314.9, 315.0, 360.0, 405.0, -1.0, -45.0, None)
    reports = [report(bearing=bearing) for bearing in bearings]
    reports.append(report("parked", bearing=0.0, isinactive="true"))
    assert collect_sorted_rows(answer("north", reports)) == [
        ("1", bearing, MIDNIGHT_MS) for bearing in (0.0, 45.0, 315.0, 360.0)
    ]


def test_heading_range_is_configurable(answer):
    reports = [report(bearing=bearing) for bearing in (329.0, 330.0, 10.0, 11.0, -1.0)]
    result_df = answer("north", reports, centre=-10, tolerance=20).select("bearing")
    assert collect_sorted_rows(result_df) == [(10.0,), (330.0,)]


def test_trains_returns_latest_train_report_per_vehicle(answer):
    reports = [
        report("a", 2, vtype=5, laststopid=None),
        report("a", 1, vtype=5, laststopid=7),
        report("a", 3, vtype=2, laststopid=8),
        report("b", vtype=5, laststopid=1),
        report("b", vtype=5, laststopid=2),
        report("b", vtype=5, laststopid=3, lastupdate="9"),
        report("c", vtype=5, lastupdate=None),
        report("bus"),
    ]
    assert collect_sorted_rows(answer("trains", reports)) == [
        ("a", MIDNIGHT_MS + 2, None),
        ("b", MIDNIGHT_MS, 2),
        ("c", None, None),
    ]


def test_mostdelayed_sorts_by_delay_and_breaks_ties_by_id(answer):
    reports = [
        report(vehicle_id, delay=3.0) for vehicle_id in ("9", "10", None, "a", "B", "b")
    ]
    reports += [report("z", delay=4.0), report("parked", delay=9e3, isinactive="true")]
    ranking = collect_rows(answer("mostdelayed", reports))
    assert [row[0] for row in ranking] == ["z", None, "10", "9", "B"]


def test_vehicle_back_on_time_is_recently_delayed_but_not_most_delayed(answer):
    reports = [report(at=1, delay=5.0), report(at=2, delay=0.0)]
    assert collect_sorted_rows(answer("mostdelayed", reports)) == []
    assert collect_sorted_rows(answer("delayed3min", reports)) == [
        ("1", MIDNIGHT_MS + 1)
    ]


def test_cutoff_is_exclusive_and_ignores_inactive_reports(answer):
    reports = [
        report("on the cutoff", 0, delay=100.0),
        report("just inside", 1, delay=4.0),
        report("newest", 180_000, delay=-1.0),
        report("unknown delay", 2, delay=None),
        report("parked", 999_000, isinactive="true"),
    ]
    assert collect_sorted_rows(answer("delayed3min", reports)) == [
        ("just inside", MIDNIGHT_MS + 1)
    ]
    assert collect_sorted_rows(answer("avgdelay", reports)) == [(1.5,)]


def test_average_gap_uses_ten_newest_or_stalest_vehicles(answer):
    reports = [report("heard once", 99_000)]
    for i in range(1, 12):
        offsets_ms = (1000 * i, 0, 1000 * i - i)
        reports += [report(str(i), offset_ms) for offset_ms in offsets_ms]
    assert collect_sorted_rows(answer("avganntime", reports)) == [(7.0,)]
    assert collect_sorted_rows(answer("avganntime", reports, stalest=True)) == [(5.5,)]


def test_duplicate_report_gives_zero_gap_unless_distinct_times_is_set(answer):
    reports = [report(at=offset_ms) for offset_ms in (0, 10, 10)]
    assert collect_sorted_rows(answer("avganntime", reports)) == [(0.0,)]
    assert collect_sorted_rows(answer("avganntime", reports, distinct_times=True)) == [
        (10.0,)
    ]


@pytest.mark.parametrize(
    "reports", [generate_dirty_tables()["reports"], []], ids=["rough", "empty"]
)
def test_archive_results_match_capture_line_results(spark, tmp_path, reports):
    data_dir = write_tables(
        tmp_path, reports=reports, capture_lines=make_capture_rows(reports)
    )
    results = archive_run_modes_job(spark, data_dir).toArrow()
    assert_matches_sql(results, data_dir, catalog.get_job_sql("run_modes"))


@pytest.mark.parametrize("modes", [[], ["south"], [*MODES, ""]])
def test_missing_or_unknown_mode_raises_before_reading(spark, tmp_path, modes):
    with pytest.raises(ValueError, match="choose from north"):
        query_captures(spark, str(tmp_path / "missing"), modes)


def test_wall_clock_is_rejected_for_stored_reports(answer):
    with pytest.raises(ValueError, match="no arrival times"):
        answer("avgdelay", [report()], clock="moving")
