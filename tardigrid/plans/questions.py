"""The six standard fleet queries, each identified by a mode name.

A query runs in two steps: active reports are aggregated into a *summary*, and the result is
derived from that summary. Batch jobs compute the summary in one pass, while streaming jobs
maintain it as state. Both use the queries defined here, so their results are consistent.

Ids are compared as exact strings, and reports without an id count as a single vehicle. Rankings
break ties by id.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.functions.clock import RECENT_WINDOW_MS
from tardigrid.operators.filters import active, filter_by_heading, filter_timestamped
from tardigrid.operators.latest import top_n_per_group
from tardigrid.schema import TRAIN_VTYPE
from tardigrid.scratch import materialize, create_scratch_folder, stored
from tardigrid.sinks.tables import create_empty_df
from tardigrid.sources.captures import export_lines, read_capture_folder
from tardigrid.sources.tables import archive, capture_lines
from tardigrid.sources.wire import parse_captured_reports

CLOCK_MODES = ("reports", "moving", "start")

_COMBINED_SCHEMA = (
    "mode string, id string, lastupdate bigint, bearing double, laststopid int, delay double, "
    "average double"
)


@dataclass(frozen=True)
class QueryConfig:
    """Thresholds and options for the fleet queries.

    ``clock`` sets the end of the trailing window: the event time of the latest active report
    (``reports``), the arrival time of the latest line (``moving``), or the fixed arrival time of
    the first line (``start``). The last two require a live feed. ``stalest`` measures the reporting
    gap on the least recently seen vehicles instead of the most recent, and ``distinct_times``
    deduplicates timestamps so that a redelivery cannot make that gap 0. ``remember_ms`` is the TTL,
    from arrival, of the streaming heading query's deduplication state. Setting it bounds the state,
    but a duplicate that arrives after expiry is emitted again.
    """

    centre: float = 0
    tolerance: float = 45
    train_type: int = TRAIN_VTYPE
    delayed_above: float = 0
    lookback_ms: int = RECENT_WINDOW_MS
    board_size: int = 5
    gap_vehicles: int = 10
    clock: str = "reports"
    stalest: bool = False
    distinct_times: bool = False
    remember_ms: int | None = None

    def __post_init__(self) -> None:
        if self.clock not in CLOCK_MODES:
            raise ValueError(
                f"unknown clock {self.clock!r}; choose from {', '.join(CLOCK_MODES)}"
            )


DEFAULT_QUERY_CONFIG = QueryConfig()


def headings(
    reports: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return reports that match the configured heading, including duplicates."""
    return filter_by_heading(reports, rules.centre, rules.tolerance).select(
        "id", "bearing", "lastupdate"
    )


def get_distinct_headings(
    reports: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return deduplicated reports that match the configured heading."""
    return headings(reports, rules).distinct()


def build_vehicle_aggregates(rules: QueryConfig) -> list[Column]:
    """Build the per-vehicle aggregates. All are maxima, so duplicates and order have no effect."""
    event_time = F.col("lastupdate")
    stop_id = F.when(event_time.isNotNull(), F.col("laststopid")).alias("laststopid")
    return [
        F.max(F.when(event_time.isNotNull(), F.struct(event_time, "delay"))).alias(
            "latest"
        ),
        F.max(F.when(F.col("delay") > rules.delayed_above, event_time)).alias(
            "delayed_at"
        ),
        F.max(
            F.when(F.col("vtype") == rules.train_type, F.struct(event_time, stop_id))
        ).alias("train"),
    ]


def summarize_vehicles(
    reports: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Aggregate reports into one row per vehicle for the train and delay queries."""
    return reports.groupBy("id").agg(*build_vehicle_aggregates(rules))


def get_latest_two_timestamps(
    reports: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the two latest timestamps for each vehicle. Safe to reapply to its own output."""
    times = filter_timestamped(reports).select("id", "lastupdate")
    if rules.distinct_times:
        times = times.distinct()
    return top_n_per_group(times, ["id"], [F.desc("lastupdate")], 2).drop("place")


def cutoff(vehicles: DataFrame, rules: QueryConfig) -> Column:
    """Return the timestamp after which a report counts as recent.

    A vehicle has a recent report if and only if its latest report is recent, so the cutoff can be
    applied after aggregation. This allows it to advance in a streaming job.
    """
    window_end = {
        "reports": F.max("latest.lastupdate"),
        "moving": F.max("last_arrival"),
        "start": F.min("first_arrival"),
    }[rules.clock]
    return vehicles.agg(window_end - rules.lookback_ms).scalar()


def list_heading_reports(
    sightings: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return every report that matches the configured heading, not just each vehicle's latest."""
    return sightings.select("id", "bearing", "lastupdate")


def get_latest_train_stops(
    vehicles: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the stop and timestamp of the latest train report for each vehicle that has one."""
    return vehicles.filter(F.col("train").isNotNull()).select("id", "train.*")


def get_most_delayed(
    vehicles: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the top vehicles by latest reported delay, excluding those no longer delayed."""
    delayed = vehicles.select("id", "latest.*").filter(
        F.col("delay") > rules.delayed_above
    )
    return delayed.orderBy(F.desc("delay"), "id").limit(rules.board_size)


def get_recently_delayed(
    vehicles: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the vehicles most recently reported as delayed, even if they are now on time."""
    delayed = vehicles.select("id", F.col("delayed_at").alias("lastupdate"))
    recent = delayed.filter(F.col("lastupdate") > cutoff(vehicles, rules))
    return recent.orderBy(F.desc("lastupdate"), "id").limit(rules.board_size)


def get_current_delays(
    vehicles: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the latest timestamp and delay for each vehicle with a recent report."""
    return vehicles.select("id", "latest.*").filter(
        F.col("lastupdate") > cutoff(vehicles, rules)
    )


def average_delay(
    vehicles: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compute the mean current delay, counting each vehicle once, including those on time."""
    return get_current_delays(vehicles, rules).agg(
        F.avg("delay").alias("average_delay")
    )


def compute_average_gap(
    times: DataFrame, rules: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compute the mean gap between the last two reports of the most recently seen vehicles.

    A vehicle with a single report counts towards the ``gap_vehicles`` limit but has no gap.
    """
    latest_time = F.max("lastupdate")
    previous_time = F.min("lastupdate")
    gaps = times.groupBy("id").agg(
        latest_time.alias("newest"),
        F.when(F.count("*") > 1, latest_time - previous_time).alias("gap_ms"),
    )
    sort_order = F.asc("newest") if rules.stalest else F.desc("newest")
    selected_gaps = gaps.orderBy(sort_order, "id").limit(rules.gap_vehicles)
    return selected_gaps.agg(F.avg("gap_ms").alias("average_gap_ms"))


QueryTransform = Callable[[DataFrame, QueryConfig], DataFrame]


@dataclass(frozen=True)
class SummarySpec:
    """An aggregation of active reports and the attributes it requires besides id and timestamp."""

    name: str
    fields: tuple[str, ...]
    compute: QueryTransform


HEADING_SUMMARY = SummarySpec("sightings", ("bearing",), get_distinct_headings)
VEHICLE_SUMMARY = SummarySpec(
    "vehicles", ("vtype", "delay", "laststopid"), summarize_vehicles
)
TIMESTAMP_SUMMARY = SummarySpec("times", (), get_latest_two_timestamps)


@dataclass(frozen=True)
class QuerySpec:
    """A query's input summary, result transform and output schema.

    Top-N queries set ``ranked_by`` to the column they sort on, in descending order.
    """

    summary: SummarySpec
    answer: QueryTransform
    schema: str
    ranked_by: str | None = None

    def present(self, df: DataFrame) -> DataFrame:
        """Restore the sort order of a result that was read from a table."""
        if self.ranked_by is None:
            return df
        return df.coalesce(1).sortWithinPartitions(F.desc(self.ranked_by), "id")


MODES = {
    "north": QuerySpec(
        HEADING_SUMMARY,
        list_heading_reports,
        "id string, bearing double, lastupdate bigint",
    ),
    "trains": QuerySpec(
        VEHICLE_SUMMARY,
        get_latest_train_stops,
        "id string, lastupdate bigint, laststopid int",
    ),
    "mostdelayed": QuerySpec(
        VEHICLE_SUMMARY,
        get_most_delayed,
        "id string, lastupdate bigint, delay double",
        ranked_by="delay",
    ),
    "delayed3min": QuerySpec(
        VEHICLE_SUMMARY,
        get_recently_delayed,
        "id string, lastupdate bigint",
        ranked_by="lastupdate",
    ),
    "avgdelay": QuerySpec(VEHICLE_SUMMARY, average_delay, "average_delay double"),
    "avganntime": QuerySpec(
        TIMESTAMP_SUMMARY, compute_average_gap, "average_gap_ms double"
    ),
}


def group_queries_by_summary(
    modes: Iterable[str],
) -> dict[SummarySpec, dict[str, QuerySpec]]:
    """Group the modes' queries by summary. Raise ``ValueError`` for no modes or an unknown one."""
    groups: dict[SummarySpec, dict[str, QuerySpec]] = {}
    for mode in modes:
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
        groups.setdefault(MODES[mode].summary, {})[mode] = MODES[mode]
    if not groups:
        raise ValueError(f"no mode given; choose from {', '.join(MODES)}")
    return groups


def get_required_fields(summaries: Iterable[SummarySpec]) -> list[str]:
    """Return the attributes that must be parsed to compute the summaries."""
    summary_fields = sorted(
        {field for summary in summaries for field in summary.fields}
    )
    return ["id", "isinactive", "lastupdate", *summary_fields]


def query_reports(
    reports: DataFrame,
    modes: Collection[str],
    rules: QueryConfig = DEFAULT_QUERY_CONFIG,
) -> dict[str, DataFrame]:
    """Run the selected queries on parsed reports, such as the archive or a typed table.

    The reports are scanned eagerly, once per summary. The results read only the summaries.
    """
    groups = group_queries_by_summary(modes)
    if rules.clock != "reports":
        raise ValueError(
            "stored reports hold no arrival times: only the 'reports' clock applies"
        )
    results = {}
    for summary, queries in groups.items():
        summary_df = materialize(summary.compute(active(reports), rules))
        results |= {
            mode: query.answer(summary_df, rules) for mode, query in queries.items()
        }
    return results


def query_captures(
    spark: SparkSession,
    folder: str,
    modes: Collection[str],
    rules: QueryConfig = DEFAULT_QUERY_CONFIG,
) -> dict[str, DataFrame]:
    """Run the selected queries on a folder of capture files, parsing the files only once."""
    groups = group_queries_by_summary(modes)
    parsed = parse_captured_reports(
        read_capture_folder(spark, folder), get_required_fields(groups)
    )
    with stored(active(parsed)) if len(groups) > 1 else nullcontext(parsed) as reports:
        return query_reports(reports, modes, rules)


def union_results(spark: SparkSession, results: Mapping[str, DataFrame]) -> DataFrame:
    """Union query results into one DataFrame with a ``mode`` column. Unused columns are null."""
    column_renames = {"average_delay": "average", "average_gap_ms": "average"}
    labelled_results = (
        df.withColumnsRenamed(column_renames).withColumn("mode", F.lit(mode))
        for mode, df in results.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        labelled_results,
        create_empty_df(spark, _COMBINED_SCHEMA),
    )


def _run_queries(
    spark: SparkSession,
    data_dir: str,
    modes: Collection[str],
    rules: QueryConfig = DEFAULT_QUERY_CONFIG,
) -> dict[str, DataFrame]:
    """Export the capture table in ``data_dir`` to temporary files and run the queries on them."""
    with create_scratch_folder(spark, "captures") as folder:
        export_lines(capture_lines(spark, data_dir), folder.path)
        return query_captures(spark, folder.path, modes, rules)


def _run_query(
    spark: SparkSession,
    data_dir: str,
    mode: str,
    rules: QueryConfig = DEFAULT_QUERY_CONFIG,
) -> DataFrame:
    return _run_queries(spark, data_dir, [mode], rules)[mode]


def north_heading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured reports of active vehicles heading north."""
    return _run_query(spark, data_dir, "north")


def trains_latest_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported stop for each train in the capture files."""
    return _run_query(spark, data_dir, "trains")


def top_delayed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five vehicles with the largest delay in their latest captured report."""
    return _run_query(spark, data_dir, "mostdelayed")


def recent_delayed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently delayed vehicles in the capture's last three minutes."""
    return _run_query(spark, data_dir, "delayed3min")


def avg_recent_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean current delay of vehicles seen in the capture's last three minutes."""
    return _run_query(spark, data_dir, "avgdelay")


def avg_report_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest reporting gap of the capture's ten most recently seen vehicles."""
    return _run_query(spark, data_dir, "avganntime")


def avg_report_gap_stalest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest reporting gap of the capture's ten least recently seen vehicles."""
    return _run_query(spark, data_dir, "avganntime", QueryConfig(stalest=True))


def run_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six queries on the capture files and union the results."""
    return union_results(spark, _run_queries(spark, data_dir, MODES))


def archive_run_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six queries on the archive, which needs no parsing, and union the results."""
    return union_results(spark, query_reports(archive(spark, data_dir), MODES))
