"""Load and maintain report tables. All loads are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.folders import Folder
from tardigrid.functions.clock import utc_day
from tardigrid.operators.filters import active, attributable
from tardigrid.operators.latest import latest_by_key, latest_reports
from tardigrid.schema import ATTRIBUTES, TYPED_SCHEMA
from tardigrid.scratch import resolve_output_path
from tardigrid.sinks.tables import (
    DATE_PARTITION_COLUMN,
    SnapshotTable,
    insert_missing,
    write_table,
)
from tardigrid.sources.tables import (
    archive,
    capture_lines,
    feed_lines,
    read_raw_archive,
)
from tardigrid.sources.wire import (
    parse_captured_reports,
    to_typed_reports,
    parse_lines,
    rejection_reason,
    unwrap_capture_lines,
    nullify_non_finite,
)

_STATE_VALUE_COLUMNS = ("lineid", "laststopid", "delay")
_HISTORY_KEY = ("id", "lastupdate")
_HISTORY_VALUE_COLUMNS = ("isinactive", "laststopid", "delay", "globalid")
_CAPTURE_ORDER = ("file_name", "line_no")


class ParsedFeedTables:
    """Parsed feed storage: typed ``reports`` partitioned by day and a ``quarantine`` for bad lines.

    Parsing once enables column pruning, partition pruning and predicate pushdown, none of which
    work on JSON text. The tables are the ``part=reports`` and ``part=quarantine`` partitions of one
    directory, so a single pass writes both and every line lands in one of them.
    """

    _SCHEMA = f"message_id bigint, {TYPED_SCHEMA}, value string, part string"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Parse and append only the lines whose ``message_id`` is not already in either table."""
        new_lines = lines.select("message_id", "value")
        if self._folder.exists():
            min_message_id = new_lines.agg(F.min("message_id")).scalar()
            existing = self._read().filter(F.col("message_id") >= min_message_id)
            new_lines = new_lines.join(existing, "message_id", "left_anti")
        is_readable = F.col("readable")
        parsed = to_typed_reports(parse_lines(new_lines)).withColumns(
            {
                "value": F.when(~is_readable, F.col("value")),
                "part": F.when(is_readable, "reports").otherwise("quarantine"),
            }
        )
        writer = parsed.drop("readable").write.mode("append")
        writer.partitionBy("part", DATE_PARTITION_COLUMN).parquet(self._folder.path)

    def reports(self) -> DataFrame:
        """Return successfully parsed lines as typed reports with their ``message_id``."""
        return self._read().filter(F.col("part") == "reports").drop("value", "part")

    def quarantine(self) -> DataFrame:
        """Return the raw lines that failed to parse."""
        return (
            self._read()
            .filter(F.col("part") == "quarantine")
            .select("message_id", "value")
        )

    def _read(self) -> DataFrame:
        return self._folder.spark.read.schema(self._SCHEMA).parquet(self._folder.path)


def get_rejected_lines(captures: DataFrame) -> DataFrame:
    """Return unparseable capture lines with their file name, line number and rejection reason."""
    rejected = parse_lines(unwrap_capture_lines(captures), ["id"]).filter(
        ~F.col("readable")
    )
    return rejected.select(
        "file_name", "line_no", rejection_reason().alias("reason"), "raw_line"
    )


def compact(raw_reports: DataFrame) -> DataFrame:
    """Deduplicate on all attributes, keeping the lowest ``report_id`` and adding ``copy_count``."""
    # Put the nearly unique globalid first, so sorting rarely compares the other sixteen columns.
    dedup_keys = sorted(ATTRIBUTES, key=lambda name: name != "globalid")
    return (
        nullify_non_finite(raw_reports)
        .groupBy(*dedup_keys)
        .agg(
            F.min("report_id").alias("report_id"),
            F.min_by("geometry", "report_id").alias("geometry"),
            F.count("*").alias("copy_count"),
        )
        .select("report_id", *ATTRIBUTES, "geometry", "copy_count")
    )


class VehicleStateTable:
    """A stored table of each vehicle's latest state, with the ``action`` of the last merge."""

    SCHEMA = "id string, action string, lastupdate bigint, lineid int, laststopid int, delay double"

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(Folder(spark, path), self.SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge_archive(self, reports: DataFrame) -> None:
        self._merge(
            latest_reports(attributable(active(reports)), ["id"], _STATE_VALUE_COLUMNS)
        )

    def merge_captures(self, captures: DataFrame) -> None:
        reports = parse_captured_reports(
            captures, ["id", "isinactive", "lastupdate", *_STATE_VALUE_COLUMNS]
        )
        order_by = ["lastupdate", *_CAPTURE_ORDER]
        self._merge(
            latest_by_key(
                attributable(active(reports)), ["id"], order_by, _STATE_VALUE_COLUMNS
            )
        )

    def _merge(self, updates: DataFrame) -> None:
        """Upsert into a new table version. Only a strictly newer report replaces a stored one."""
        state = F.struct("lastupdate", *_STATE_VALUE_COLUMNS)
        stored = self.read().select("id", state.alias("stored"))
        incoming = updates.select("id", state.alias("incoming"))
        action = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(F.col("incoming.lastupdate") > F.col("stored.lastupdate"), "updated")
            .otherwise("kept")
        )
        merged_state = F.when(action == "kept", F.col("stored")).otherwise(
            F.col("incoming")
        )
        merged = stored.join(incoming, "id", "full").select(
            "id", action.alias("action"), merged_state.alias("state")
        )
        version = max(self._table.versions(), default=-1) + 1
        self._table.write(merged.select("id", "action", "state.*"), version)


def _insert_missing_history(
    reports: DataFrame, order_by: tuple[str, ...], source: str, path: str
) -> DataFrame:
    deduplicated = latest_by_key(
        attributable(reports), _HISTORY_KEY, order_by, _HISTORY_VALUE_COLUMNS
    )
    history = deduplicated.select(
        *_HISTORY_KEY,
        utc_day(F.col("lastupdate")).alias("event_date"),
        F.lit(source).alias("source"),
        *_HISTORY_VALUE_COLUMNS,
    )
    return insert_missing(history, path, _HISTORY_KEY)


def store_history(reports: DataFrame, path: str) -> DataFrame:
    """Store the last received archive report per vehicle and timestamp, partitioned by day."""
    return _insert_missing_history(reports, ("report_id",), "archive", path)


def backfill_history(captures: DataFrame, path: str) -> DataFrame:
    """Insert captured reports missing from the history table, leaving existing rows unchanged."""
    reports = parse_captured_reports(captures, [*_HISTORY_KEY, *_HISTORY_VALUE_COLUMNS])
    return _insert_missing_history(reports, _CAPTURE_ORDER, "capture", path)


def shred_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the recorded feed into a typed table partitioned by day, quarantining bad lines."""
    tables = ParsedFeedTables(spark, resolve_output_path(spark, output))
    tables.load(feed_lines(spark, data_dir))
    return tables.reports()


def quarantine_lines_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every capture line that the other jobs skip, with its rejection reason."""
    rejected = get_rejected_lines(capture_lines(spark, data_dir))
    return insert_missing(rejected, resolve_output_path(spark, output), _CAPTURE_ORDER)


def distinct_reports_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated archive and list the retained reports."""
    table = write_table(
        compact(read_raw_archive(spark, data_dir)), resolve_output_path(spark, output)
    )
    return table.select("report_id", "id", "lastupdate", "globalid", "copy_count")


def vehicle_state_upsert_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest vehicle states from the archive, then from the capture files."""
    state_table = VehicleStateTable(spark, resolve_output_path(spark, output))
    state_table.merge_archive(archive(spark, data_dir))
    state_table.merge_captures(capture_lines(spark, data_dir))
    return state_table.read()


def archive_backfill_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the archive partitioned by day, then backfill missing reports from capture files."""
    path = resolve_output_path(spark, output)
    store_history(archive(spark, data_dir), path)
    return backfill_history(capture_lines(spark, data_dir), path)
