"""Streaming versions of the six query modes, updated incrementally from a live feed.

Each job's state is the summary that the batch version computes in a single run. On every trigger
the batch code derives the results from that summary. This avoids chaining stateful operators, lets
the three-minute cutoff advance, and gives the same results when lines arrive late or out of order.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tardigrid.functions.clock import format_duration, received_ms
from tardigrid.operators.filters import filter_by_heading, is_active
from tardigrid.plans.questions import (
    DEFAULT_QUERY_CONFIG,
    MODES,
    HEADING_SUMMARY,
    TIMESTAMP_SUMMARY,
    VEHICLE_SUMMARY,
    QuerySpec,
    QueryConfig,
    union_results,
    get_current_delays,
    cutoff,
    headings,
    get_required_fields,
    group_queries_by_summary,
    get_latest_two_timestamps,
    build_vehicle_aggregates,
)
from tardigrid.schema import FEED_SCHEMA
from tardigrid.scratch import SPLITTABLE_PARQUET_OPTIONS, resolve_output_path, stored
from tardigrid.sinks.console import print_rows
from tardigrid.sinks.tables import BatchLog, SnapshotTable, create_empty_df
from tardigrid.sources.feeds import read_recorded_feed, socket_feed
from tardigrid.sources.files import build_file_stream_reader
from tardigrid.sources.wire import normalize_reports, parse_lines
from tardigrid.streaming.backlog import OrderedBacklog
from tardigrid.streaming.job import TRIGGER_INTERVAL, StreamJob, await_all
from tardigrid.streaming.operators import deduplicate_stream

# Called on every trigger with a title and the published rows.
ResultCallback = Callable[[str, DataFrame], None]


def _parse_query_inputs(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each line into its arrival time and, for active reports, the given fields.

    Every line advances the wall clock, so all other lines are kept with their fields set to null.
    """
    masked_columns = [F.when(is_active(), F.col(name)).alias(name) for name in fields]
    return normalize_reports(parse_lines(lines, fields)).select(
        "received_at", *masked_columns
    )


class _SharedParseJob(StreamJob):
    """Parses the feed into a table shared by downstream queries, so the source is read once."""

    def __init__(self, spark: SparkSession, folder: str, fields: Sequence[str]):
        super().__init__(spark, folder)
        self._fields = fields
        self._table = self.folder / "values"
        self._schema = _parse_query_inputs(
            create_empty_df(spark, FEED_SCHEMA), fields
        ).schema

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        writer = _parse_query_inputs(lines, self._fields).writeStream.format("parquet")
        return writer.options(path=self._table.path, **SPLITTABLE_PARQUET_OPTIONS)

    def result(self) -> DataFrame:
        """Read the parsed table as a stream."""
        return build_file_stream_reader(self.spark, self._schema).parquet(
            self._table.path
        )


class _QueryJob(StreamJob):
    """A streaming query over parsed inputs that serves all modes sharing one summary."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        questions: Mapping[str, QuerySpec],
        rules: QueryConfig = DEFAULT_QUERY_CONFIG,
        viewer: ResultCallback | None = None,
    ):
        super().__init__(spark, folder)
        self.questions = questions
        self.rules = rules
        self.viewer = viewer

    @abstractmethod
    def answer(self, mode: str) -> DataFrame:
        """Return the published result for the given mode."""

    def result(self) -> DataFrame:
        return union_results(
            self.spark, {mode: self.answer(mode) for mode in self.questions}
        )

    def show(
        self, mode: str, batch_id: int, read_result: Callable[[], DataFrame]
    ) -> None:
        if self.viewer:
            self.viewer(f"{mode}, batch {batch_id}", read_result())


class _HeadingQueryJob(_QueryJob):
    """Appends heading reports, deduplicated across micro-batches.

    Duplicates can arrive arbitrarily late, so state never expires unless ``remember_ms`` is set.
    """

    _MODE = "north"

    @cached_property
    def _log(self) -> BatchLog:
        return BatchLog(self.folder / self._MODE, MODES[self._MODE].schema)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return (
            self._new_rows(lines)
            .writeStream.outputMode("update")
            .foreachBatch(self._publish)
        )

    def _new_rows(self, inputs: DataFrame) -> DataFrame:
        rules = self.rules
        heading_reports = headings(inputs, rules)
        if rules.remember_ms is None:
            return deduplicate_stream(heading_reports)
        return (
            filter_by_heading(inputs, rules.centre, rules.tolerance)
            .withWatermark("received_at", format_duration(rules.remember_ms))
            .dropDuplicatesWithinWatermark(heading_reports.columns)
        )

    def answer(self, mode: str) -> DataFrame:
        return self._log.read()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df, batch_id)
        self.show(self._MODE, batch_id, lambda: self._log.read_batch(batch_id))


class _SnapshotQueryJob(_QueryJob):
    """Publishes each full result as a new snapshot of the table named after its mode."""

    @cached_property
    def _tables(self) -> dict[str, SnapshotTable]:
        return {
            mode: SnapshotTable(self.folder / mode, spec.schema)
            for mode, spec in self.questions.items()
        }

    @abstractmethod
    def summarise(self, inputs: DataFrame) -> DataFrame:
        """Aggregate parsed inputs into the job's summary."""

    def answer(self, mode: str) -> DataFrame:
        spec = self.questions[mode]
        table = self._tables[mode]
        if table.versions():
            return spec.present(table.read())
        empty_feed = create_empty_df(self.spark, FEED_SCHEMA)
        empty_inputs = _parse_query_inputs(
            empty_feed, get_required_fields([spec.summary])
        )
        return spec.answer(self.summarise(empty_inputs), self.rules)

    def publish(self, summary: DataFrame, batch_id: int) -> None:
        for mode, table in self._tables.items():
            table.write(self.questions[mode].answer(summary, self.rules), batch_id)
            self.show(mode, batch_id, partial(self.answer, mode))


class _VehicleQueryJob(_SnapshotQueryJob):
    """Keeps one row per vehicle in the state store."""

    def summarise(self, inputs: DataFrame) -> DataFrame:
        return inputs.groupBy("id").agg(
            *build_vehicle_aggregates(self.rules),
            F.min(received_ms()).alias("first_arrival"),
            F.max(received_ms()).alias("last_arrival"),
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return (
            self.summarise(lines)
            .writeStream.outputMode("complete")
            .foreachBatch(self._apply)
        )

    def _apply(self, vehicles: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch, since every action on it would update and commit the state
        # store again. Caching is not enough because the cutoff subquery would miss the cache.
        with stored(vehicles) as summary:
            self.publish(summary, batch_id)


class _GapQueryJob(_SnapshotQueryJob):
    """Stores each vehicle's latest two timestamps in a table, as streaming has no top-2 aggregate."""

    @cached_property
    def _state(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "state", "id string, lastupdate bigint")

    def summarise(self, inputs: DataFrame) -> DataFrame:
        return get_latest_two_timestamps(inputs, self.rules)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.select("id", "lastupdate").writeStream.foreachBatch(self._apply)

    def _apply(self, times: DataFrame, batch_id: int) -> None:
        previous_state = self._state.read(before=batch_id)
        self._state.write(self.summarise(previous_state.unionByName(times)), batch_id)
        self.publish(self._state.read(before=batch_id + 1), batch_id)


_JOBS_BY_SUMMARY = {
    HEADING_SUMMARY: _HeadingQueryJob,
    VEHICLE_SUMMARY: _VehicleQueryJob,
    TIMESTAMP_SUMMARY: _GapQueryJob,
}


class LiveQueryRunner:
    """Runs the selected modes. ``north`` appends new rows and the others publish full snapshots.

    Modes that need the same summary share one streaming query and its state. A folder must only be
    reused with the source, modes and config of its first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        modes: Iterable[str],
        folder: str | None = None,
        rules: QueryConfig = DEFAULT_QUERY_CONFIG,
        viewer: ResultCallback | None = None,
    ):
        query_groups = group_queries_by_summary(modes)
        root = resolve_output_path(spark, folder)
        self._fields = get_required_fields(query_groups)
        self._jobs = [
            _JOBS_BY_SUMMARY[summary](
                spark, f"{root}/{summary.name}", questions, rules, viewer
            )
            for summary, questions in query_groups.items()
        ]
        share_parser = len(query_groups) > 1
        self._parser = (
            _SharedParseJob(spark, f"{root}/parsed", self._fields)
            if share_parser
            else None
        )

    def start(
        self, lines: DataFrame, interval: str = TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Start or resume, publishing every ``interval`` until the returned queries are stopped."""
        if self._parser is None:
            return self._start_jobs(self.extract(lines), interval)
        parse_query = self._parser.start(lines, interval)
        return [parse_query, *self._start_jobs(self._parser.result(), interval)]

    def drain(self, lines: DataFrame) -> None:
        """Start or resume, process all available lines and stop."""
        self.drain_extracted(
            self._parser.drain(lines) if self._parser else self.extract(lines)
        )

    def extract(self, lines: DataFrame) -> DataFrame:
        """Extract ``received_at`` and the fields required by the queries from each line."""
        return _parse_query_inputs(lines, self._fields)

    def drain_extracted(self, inputs: DataFrame) -> None:
        """Like :meth:`drain`, but for a stream already parsed by :meth:`extract`."""
        await_all(self._start_jobs(inputs, interval=None))

    def _start_jobs(
        self, inputs: DataFrame, interval: str | None
    ) -> list[StreamingQuery]:
        return [job.start(inputs, interval) for job in self._jobs]

    def answers(self) -> dict[str, DataFrame]:
        """Return the latest published result for each mode."""
        return {mode: job.answer(mode) for job in self._jobs for mode in job.questions}


def _compute_wall_clock_delay(vehicles: DataFrame, rules: QueryConfig) -> DataFrame:
    def compute_delay_stats(clock: str) -> DataFrame:
        clock_config = replace(rules, clock=clock)
        stats = get_current_delays(vehicles, clock_config).agg(
            F.count("delay").alias("vehicle_count"),
            F.avg("delay").alias("average_delay"),
        )
        label = F.lit(clock).alias("clock")
        return stats.select(label, cutoff(vehicles, clock_config).alias("cutoff"), "*")

    return compute_delay_stats("moving").unionByName(compute_delay_stats("start"))


class WallClockDelay(_VehicleQueryJob):
    """Averages current delays using an arrival-time cutoff, which vehicle clock skew cannot shift.

    One output row uses a cutoff that tracks the latest arrival, the other one fixed at the first.
    """

    _QUESTION = QuerySpec(
        VEHICLE_SUMMARY,
        _compute_wall_clock_delay,
        "clock string, cutoff bigint, vehicle_count bigint, average_delay double",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: QueryConfig = DEFAULT_QUERY_CONFIG,
    ):
        super().__init__(spark, folder, {"clocks": self._QUESTION}, rules)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return super().writer(
            _parse_query_inputs(lines, get_required_fields([VEHICLE_SUMMARY]))
        )

    def result(self) -> DataFrame:
        return self.answer("clocks")


def _run_to_final_result(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    mode: str,
    rules: QueryConfig = DEFAULT_QUERY_CONFIG,
) -> DataFrame:
    runner = LiveQueryRunner(spark, [mode], output, rules)
    runner.drain(read_recorded_feed(spark, data_dir))
    return runner.answers()[mode]


def stream_north_heading_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the reports of active vehicles heading north."""
    return _run_to_final_result(spark, data_dir, output, "north")


def stream_trains_latest_stop_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest reported stop of each train."""
    return _run_to_final_result(spark, data_dir, output, "trains")


def stream_top_delayed_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the five most delayed vehicles."""
    return _run_to_final_result(spark, data_dir, output, "mostdelayed")


def stream_recent_delayed_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the five vehicles most recently reported as delayed in the last three minutes."""
    return _run_to_final_result(spark, data_dir, output, "delayed3min")


def stream_recent_delayed_wall_clock_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the five most recently delayed vehicles in the last three wall-clock minutes."""
    return _run_to_final_result(
        spark, data_dir, output, "delayed3min", rules=QueryConfig(clock="moving")
    )


def stream_avg_recent_delay_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the average current delay of vehicles that reported in the last three minutes."""
    return _run_to_final_result(spark, data_dir, output, "avgdelay")


def stream_avg_report_gap_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the average latest reporting gap of the ten most recently seen vehicles."""
    return _run_to_final_result(spark, data_dir, output, "avganntime")


def stream_avg_report_gap_stalest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the average latest reporting gap of the ten least recently seen vehicles."""
    return _run_to_final_result(
        spark, data_dir, output, "avganntime", rules=QueryConfig(stalest=True)
    )


def stream_avg_delay_wall_clock_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the average delay using both a moving and a fixed wall-clock cutoff."""
    return WallClockDelay(spark, output).drain(read_recorded_feed(spark, data_dir))


def stream_socket_console_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mode: str = "trains",
    address: tuple[str, int] | None = None,
) -> DataFrame:
    """Print a mode's rows on every trigger, reading from a socket or the recorded feed.

    If ``address`` (host, port) is given, the job prints every ten seconds until it is stopped.
    """
    runner = LiveQueryRunner(spark, [mode], output, viewer=print_rows)
    if address:
        await_all(runner.start(socket_feed(spark, *address)))
    else:
        runner.drain(read_recorded_feed(spark, data_dir))
    return runner.answers()[mode]


def stream_run_modes_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all six modes with a mid-stream restart and return the union of their results."""
    folder = resolve_output_path(spark, output)
    create_runner = partial(LiveQueryRunner, spark, MODES, folder)
    backlog = OrderedBacklog(
        spark, f"{folder}/backlog", create_runner().extract, "received_at"
    )
    for inputs in backlog.deliveries(data_dir, at_least=2):
        create_runner().drain_extracted(inputs)
    return union_results(spark, create_runner().answers())
