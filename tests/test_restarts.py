"""Tests that streaming results are unaffected by batch boundaries, restarts, and crashes."""

import pytest

from tardigrid import catalog
from tardigrid.sources import files
from tests.comparison import assert_matches_sql
from tests.samples import (
    backdate,
    delete_last_commit,
    generate_dirty_tables,
    write_rows,
)

ORDER_INDEPENDENT_JOBS = (
    "raw_capture",
    "stream_avg_delay_wall_clock",
    "stream_avg_recent_delay",
    "stream_avg_report_gap",
    "stream_delay_vs_history",
    "stream_live_fleet",
    "stream_north_heading",
    "stream_recent_delayed",
    "stream_run_modes",
    "stream_sliding_delay",
    "stream_top_delayed",
    "stream_trains_latest_stop",
    "stream_vehicle_state",
)
ORDER_DEPENDENT_JOBS = (
    "stream_dedup_reports",
    "stream_delay_alerts",
    "stream_feed_health",
    "stream_top_delayed_per_trigger",
    "stream_train_board_updates",
    "stream_vehicle_sessions",
)


@pytest.mark.parametrize(
    ("name", "table"),
    [("raw_capture", "feed_lines"), ("stream_capture_ingest", "capture_lines")],
)
def test_restart_ingests_new_files_exactly_once_regardless_of_age(
    spark, tmp_path, rough_data, name, table
):
    lines = generate_dirty_tables()[table]
    table_dir = tmp_path / f"{table}.parquet"
    for index, days_old in enumerate((0, 30)):
        write_rows(table_dir / f"{index}.parquet", table, lines[index::2])
        backdate(table_dir / f"{index}.parquet", days_old)
        result_df = catalog.jobs()[name](spark, str(tmp_path), str(tmp_path / "output"))
        delete_last_commit(tmp_path / "output")
    assert_matches_sql(result_df.toArrow(), rough_data, catalog.get_job_sql(name))


@pytest.fixture(scope="module")
def tiny_triggers():
    """Limit bytes per trigger so the initial load takes one trigger and the full table several."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "BYTES_PER_TRIGGER", 35_000)
        yield
