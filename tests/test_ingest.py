"""Test that ingestion accounts for every input line and is idempotent."""

from tardigrid import catalog
from tardigrid.plans.ingest import (
    ParsedFeedTables,
    VehicleStateTable,
    archive_backfill_job,
    backfill_history,
    distinct_reports_job,
    vehicle_state_upsert_job,
)
from tardigrid.sources.captures import (
    export_lines,
    read_capture_folder,
    stream_capture_folder,
)
from tardigrid.sources.tables import capture_lines, feed_lines, read_raw_archive
from tardigrid.streaming.capture import CaptureIngest, stream_capture_ingest_job
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.samples import (
    MIDNIGHT_MS,
    backdate,
    make_capture_rows,
    delete_last_commit,
    report,
    write_capture_file,
    write_tables,
)


def test_routes_each_line_to_reports_or_quarantine_exactly_once(
    spark, rough_data, tmp_path
):
    lines = feed_lines(spark, rough_data)
    tables = ParsedFeedTables(spark, str(tmp_path / "feed"))
    for batch_df in (lines.filter("message_id % 2 = 0"), lines, lines):
        tables.load(batch_df)
    assert_matches_sql(
        tables.reports().toArrow(), rough_data, catalog.get_job_sql("shred_reports")
    )
    malformed_df = lines.join(tables.reports(), "message_id", "left_anti")
    assert_rows_equal(tables.quarantine(), malformed_df.select("message_id", "value"))
    assert (tmp_path / "feed" / "part=reports" / "event_date=2025-03-08").is_dir()


def test_deduplicated_table_preserves_columns_and_counts_all_source_rows(
    spark, rough_data, tmp_path
):
    distinct_reports_job(spark, rough_data, str(tmp_path / "compact"))
    deduplicated_df = spark.read.parquet(str(tmp_path / "compact"))
    source_df = read_raw_archive(spark, rough_data)
    assert deduplicated_df.columns == [*source_df.columns, "copy_count"]
    assert collect_sorted_rows(deduplicated_df.groupBy().sum("copy_count")) == [
        (source_df.count(),)
    ]


def test_vehicle_state_upsert_is_idempotent(spark, rough_data, tmp_path):
    path = str(tmp_path / "states")
    merged = collect_sorted_rows(vehicle_state_upsert_job(spark, rough_data, path))
    assert {row[1] for row in merged} == {"inserted", "updated", "kept"}
    state_table = VehicleStateTable(spark, path)
    state_table.merge_captures(capture_lines(spark, rough_data))
    assert_rows_equal(
        state_table.read(), [(row[0], "kept", *row[2:]) for row in merged]
    )


def test_repeated_backfill_does_not_rewrite_files(spark, rough_data, tmp_path):
    path = tmp_path / "history"
    backfilled = collect_sorted_rows(archive_backfill_job(spark, rough_data, str(path)))
    files = set(path.glob("event_date=*/*.parquet"))
    assert_rows_equal(
        backfill_history(capture_lines(spark, rough_data), str(path)), backfilled
    )
    assert files and set(path.rglob("*.parquet")) == files


def test_exported_lines_read_back_unchanged(spark, rough_data, tmp_path):
    lines = capture_lines(spark, rough_data)
    export_lines(lines, str(tmp_path))
    assert_rows_equal(
        read_capture_folder(spark, str(tmp_path)), lines.select("raw_line")
    )


def test_ingests_capture_files_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "tables"

    def run_ingest() -> CaptureIngest:
        ingest = CaptureIngest(spark, str(output_dir))
        ingest.drain(stream_capture_folder(spark, str(input_dir)))
        return ingest

    write_capture_file(
        input_dir / "a b+c%.json", [report(at=-5), report(at=9)], more=["", "{}"]
    )
    run_ingest()
    delete_last_commit(output_dir)
    write_capture_file(input_dir / "second.json", [report(isinactive="true")])
    ingest = run_ingest()
    assert collect_sorted_rows(ingest.result()) == [
        ("a b+c%.json", 4, 2, 2, 2, MIDNIGHT_MS - 5, MIDNIGHT_MS + 9),
        ("second.json", 1, 1, 0, 0, None, None),
    ]
    assert collect_sorted_rows(
        ingest.reports.read().selectExpr("file_name", "day(event_date)")
    ) == [
        ("a b+c%.json", 7),
        ("a b+c%.json", 8),
        ("second.json", 8),
    ]
    assert collect_sorted_rows(ingest.quarantine.read()) == [
        ("a b+c%.json", "blank", ""),
        ("a b+c%.json", "no_value", "{}"),
    ]


def test_file_stats_include_old_files_long_names_and_duplicate_basenames(
    spark, tmp_path
):
    input_dir = tmp_path / "in box%"
    ingest = CaptureIngest(spark)
    names = ["fresh.json", "r1/new.json", "r2/new.json", "x" * 250 + ".json"]
    for days_old, batch_names in ((0, names[:1]), (30, names[1:])):
        for name in batch_names:
            write_capture_file(input_dir / name, [report()])
            backdate(input_dir / name, days_old)
        file_stats_df = ingest.drain(stream_capture_folder(spark, str(input_dir)))
    assert collect_sorted_rows(file_stats_df.select("file_name", "line_count")) == [
        (name, 1) for name in names
    ]


def test_ingest_job_supports_long_file_names_in_capture_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, capture_lines=make_capture_rows([report()], "ž" * 1000)
    )
    assert collect_sorted_rows(
        stream_capture_ingest_job(spark, data_dir).select("file_name")
    ) == [("ž" * 1000,)]
