"""History of the live boards, as snapshots taken every ten seconds of ingestion time.

A snapshot is identified by the end of its ten-second window, ``trigger_at``, and covers all lines
received before then. Windows are independent of Spark's micro-batch boundaries, so backfilling a
day in one batch produces the same history as processing that day live.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tardigrid.functions.clock import TICK_MS, period_index, period_start, received_ms
from tardigrid.operators.filters import is_active, is_delayed
from tardigrid.operators.intervals import top_n_per_step
from tardigrid.operators.ordered import CHUNK_MS, PRECEDING_ROWS
from tardigrid.plans.questions import DEFAULT_QUERY_CONFIG
from tardigrid.schema import ATTRIBUTES, TRAIN_VTYPE
from tardigrid.scratch import stored
from tardigrid.sinks.state import VehicleTable, filter_by_vehicle_ids
from tardigrid.sinks.tables import BatchLog, SnapshotTable
from tardigrid.sources.wire import normalize_reports, parse_lines
from tardigrid.streaming.backlog import OrderedJob


def _trigger_at() -> Column:
    return ((F.col("step") + 1) * TICK_MS).alias("trigger_at")


def _compute_validity_intervals(
    step_reports: DataFrame, first_step: int, last_step: int
) -> DataFrame:
    """Compute the interval ``[from_step, until_step)`` in which a report is its vehicle's latest.

    Steps are partitioned into chunks, each seeded with the vehicle's latest report from earlier
    chunks. These carried-forward rows have a null ``step``. Reports from earlier batches are
    assigned ``first_step - 1``.
    """
    report = F.col("report")
    across_chunks = Window.partitionBy("id").orderBy("chunk")
    within_chunk = Window.partitionBy("id", "chunk").orderBy("step")
    chunked_df = (
        step_reports.filter(report.isNotNull())
        .withColumn("step", F.coalesce("step", F.lit(first_step - 1)))
        .withColumn("chunk", period_start(F.col("step"), CHUNK_MS // TICK_MS))
    )
    carry_forward_df = (
        chunked_df.groupBy("id", "chunk")
        .agg(F.max(report).alias("report"))
        .withColumn(
            "report", F.max(report).over(across_chunks.rowsBetween(*PRECEDING_ROWS))
        )
        .withColumn(
            "next_chunk", F.lead("chunk", default=last_step + 1).over(across_chunks)
        )
    )
    return (
        chunked_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(
            "shown", F.max(report).over(within_chunk.rowsBetween(*PRECEDING_ROWS))
        )
        .withColumn("next_chunk", F.max("next_chunk").over(within_chunk))
        .filter(
            report.isNotNull() & (F.col("shown").isNull() | (report > F.col("shown")))
        )
        .select(
            "id",
            "step",
            "report.*",
            F.coalesce("step", "chunk").alias("from_step"),
            F.coalesce(F.lead("step").over(within_chunk), "next_chunk").alias(
                "until_step"
            ),
        )
    )


class _BoardHistory(OrderedJob):
    """Records each micro-batch's updates to a board. Batches must be ordered by ``received_at``.

    A *step* is the index of a snapshot window. The latest window stays open because the next batch
    may add to it. The state holds each vehicle's latest report, with ties broken by the highest
    ``measure``. Each trigger updates state only for the vehicles in its batch.
    """

    measure: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        report_type = (
            f"struct<lastupdate: bigint, {self.measure}: {ATTRIBUTES[self.measure]}>"
        )
        self._state = VehicleTable(
            self.folder / "state", f"id string, report {report_type}"
        )
        self._open_step = SnapshotTable(self.folder / "open_step", "step bigint")
        self._history = BatchLog(self.folder / "history", self.schema)

    @abstractmethod
    def counts(self) -> Column:
        """Return the predicate that selects which timestamped reports apply to this board."""

    @abstractmethod
    def relevant(self, state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Select the state rows needed to process a batch with the reports in ``updates_df``."""

    @abstractmethod
    def publish(
        self, step_reports: DataFrame, first_step: int, last_step: int, batch_id: int
    ) -> None:
        """Write the board history from ``first_step`` through ``last_step``."""

    def extract(self, lines: DataFrame) -> DataFrame:
        fields = ["id", "vtype", "isinactive", "lastupdate", self.measure]
        is_eligible = self.counts() & F.col("lastupdate").isNotNull()
        # Any line triggers its window's snapshot, so keep ineligible ones with null id and report.
        return normalize_reports(parse_lines(lines, fields)).select(
            "received_at",
            F.when(is_eligible, F.col("id")).alias("id"),
            F.when(is_eligible, F.struct("lastupdate", self.measure)).alias("report"),
        )

    def consume(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        open_step_df = self._open_step.read(before=batch_id)
        # If the receiver's clock moves backwards, assign the line to the open window.
        step = F.greatest(
            period_index(received_ms(), TICK_MS), open_step_df.scalar()
        ).alias("step")
        incoming_df = batch_df.select("id", step, "report").unionByName(
            open_step_df, allowMissingColumns=True
        )
        latest_report = F.max("report").alias("report")
        with stored(
            incoming_df.groupBy("id", "step").agg(latest_report)
        ) as step_reports:
            first_step, last_step = step_reports.agg(
                F.min("step"), F.max("step")
            ).first()
            if last_step is None:
                return
            updates_df = step_reports.filter(F.col("report").isNotNull()).drop("step")
            with stored(
                self.relevant(self._state.read(before=batch_id), updates_df)
            ) as state_df:
                combined_df = step_reports.unionByName(
                    state_df, allowMissingColumns=True
                )
                self.publish(combined_df, first_step, last_step, batch_id)
                self._state.upsert(
                    updates_df.unionByName(state_df).groupBy("id").agg(latest_report),
                    batch_id,
                )
        self._open_step.write(
            self.spark.range(last_step, last_step + 1, 1, 1).toDF("step"), batch_id
        )


class DelayBoardSnapshots(_BoardHistory):
    """Records every snapshot of the five most delayed vehicles.

    A snapshot is stored in the ``open`` table until its window closes, then appended to the history.
    """

    measure = "delay"
    schema = "trigger_at bigint, place int, id string, lastupdate bigint, delay double"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._open = SnapshotTable(self.folder / "open", self.schema)

    def counts(self) -> Column:
        return is_active()

    def relevant(self, state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Select state for the updated vehicles and the five most delayed unchanged vehicles.

        No other unchanged vehicle can appear on the board.
        """
        unchanged_df = filter_by_vehicle_ids(state_df, updates_df, "left_anti")
        top_delayed_df = unchanged_df.orderBy(F.desc("report.delay"), "id").limit(
            DEFAULT_QUERY_CONFIG.board_size
        )
        return filter_by_vehicle_ids(state_df, updates_df).unionByName(top_delayed_df)

    def publish(
        self, step_reports: DataFrame, first_step: int, last_step: int, batch_id: int
    ) -> None:
        intervals = (
            _compute_validity_intervals(step_reports, first_step, last_step)
            .filter(is_delayed())
            .drop("step")
        )
        snapshot_steps = (
            step_reports.select("step").filter(F.col("step").isNotNull()).distinct()
        )
        sort_cols = [F.desc("delay"), F.asc("id")]
        top_delayed_df = top_n_per_step(
            intervals,
            snapshot_steps,
            sort_cols,
            DEFAULT_QUERY_CONFIG.board_size,
            last_step + 2 - first_step,
        )
        is_closed = F.col("trigger_at") <= last_step * TICK_MS
        with stored(
            top_delayed_df.select(_trigger_at(), "place", "id", "lastupdate", "delay")
        ) as snapshots:
            self._history.append(snapshots.filter(is_closed), batch_id)
            self._open.write(snapshots.filter(~is_closed), batch_id)

    def result(self) -> DataFrame:
        """Return the snapshots of all closed windows and the current snapshot of the open one."""
        batch_id = max(self._open.versions(), default=-1)
        closed_df = self._history.read_batches().filter(F.col("batch_id") <= batch_id)
        return closed_df.drop("batch_id").unionByName(
            self._open.read(before=batch_id + 1)
        )


class TrainBoardUpdates(_BoardHistory):
    """Records a changelog of the train board that can be replayed to rebuild any snapshot.

    Changes are logged immediately. If a later batch updates the same train within the same window,
    its row supersedes the earlier one.
    """

    measure = "laststopid"
    schema = "trigger_at bigint, id string, lastupdate bigint, laststopid int"

    def counts(self) -> Column:
        return is_active() & (F.col("vtype") == TRAIN_VTYPE)

    def relevant(self, state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return filter_by_vehicle_ids(state_df, updates_df)

    def publish(
        self, step_reports: DataFrame, first_step: int, last_step: int, batch_id: int
    ) -> None:
        changes_df = _compute_validity_intervals(
            step_reports, first_step, last_step
        ).filter(F.col("step") >= first_step)
        self._history.append(
            changes_df.withColumn("trigger_at", _trigger_at()), batch_id
        )

    def result(self) -> DataFrame:
        return self._history.read_latest("trigger_at", "id")


def stream_top_delayed_per_trigger_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every ten-second snapshot of the five most delayed vehicles."""
    return DelayBoardSnapshots(spark, output).drain_in_order(data_dir)


def stream_train_board_updates_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the changelog of the live train board."""
    return TrainBoardUpdates(spark, output).drain_in_order(data_dir)
