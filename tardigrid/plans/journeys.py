"""Vehicle movement analysis: stop visits, travel times, headways, trips and bunching.

There is no timetable, so movement is inferred from reports. A *visit* is a run of consecutive
reports with the same last stop. It starts with an *arrival* if the vehicle recently reported a
different stop; after a reporting gap, the arrival time is unknown. A *hop* is the movement between
two consecutive arrivals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.functions.clock import RECENT_WINDOW_MS, TICK_MS, period_start, utc_day
from tardigrid.functions.geo import distance_m
from tardigrid.operators.filters import (
    filter_not_null,
    filter_by_vehicle_type,
    filter_valid_positions,
)
from tardigrid.operators.latest import build_service_track
from tardigrid.operators.ordered import (
    time_chunk,
    with_previous_unbounded,
    with_previous,
    with_preceding_sum,
)
from tardigrid.operators.proximity import find_close_pairs
from tardigrid.operators.quantiles import (
    MEDIAN_PERCENTILE,
    build_histogram,
    describe_gaps,
    quantile,
)
from tardigrid.operators.runs import find_runs, find_run_segments
from tardigrid.schema import TRAIN_VTYPE
from tardigrid.scratch import materialize
from tardigrid.sources.tables import archive

SEGMENT_KEY = ["from_stop", "to_stop"]
MAX_SPEED_M_PER_S = 100

_SERVICE_KEY = ["lineid", "finalstopid"]


def build_stop_sequence(reports: DataFrame, *columns: str) -> DataFrame:
    """Return reports that have a stop ID, with the given columns and their ``previous_<column>``.

    ``arrived`` is true for an arrival, false within a visit, and null after a reporting gap.
    """
    value_columns = ["laststopid", *columns]
    track = filter_not_null(build_service_track(reports, *value_columns), "laststopid")
    lagged = with_previous(track, ["id"], "lastupdate", RECENT_WINDOW_MS, value_columns)
    return lagged.withColumn(
        "arrived", F.col("laststopid") != F.col("previous_laststopid")
    )


def is_visit_start() -> Column:
    """Return whether a row from :func:`build_stop_sequence` is the first of its visit."""
    return ~F.col("arrived").eqNullSafe(False)


def hops(stop_sequence: DataFrame, *columns: str) -> DataFrame:
    """Derive hops from :func:`build_stop_sequence`, with ``start_<column>``/``end_<column>``."""
    value_columns = ["laststopid", "arrived", *columns]
    visits = stop_sequence.filter(is_visit_start()).select(
        "id", "lastupdate", *value_columns
    )
    return (
        with_previous_unbounded(visits, ["id"], "lastupdate", value_columns)
        .filter(F.col("previous_arrived") & F.col("arrived"))
        .select(
            "id",
            (F.col("lastupdate") - F.col("gap_ms")).alias("start_time"),
            F.col("previous_laststopid").alias("from_stop"),
            F.col("laststopid").alias("to_stop"),
            F.col("gap_ms").alias("duration_ms"),
            *(F.col(f"previous_{name}").alias(f"start_{name}") for name in columns),
            *(F.col(name).alias(f"end_{name}") for name in columns),
        )
    )


def build_train_stop_log(reports: DataFrame) -> DataFrame:
    """List each train's visits in order. Each is valid until the next, regardless of gaps."""
    track = build_service_track(reports, "vtype", "laststopid", "delay")
    trains = filter_not_null(filter_by_vehicle_type(track, TRAIN_VTYPE), "laststopid")
    visits = materialize(
        find_runs(trains, ["laststopid"], max_gap_ms=None, opening=["delay"]).select(
            "id",
            "laststopid",
            F.col("start_time").alias("valid_from"),
            F.col("next_time").alias("valid_to"),
            "delay",
            "report_count",
        )
    )
    chunk = time_chunk("valid_from")
    numbered = with_preceding_sum(
        visits, ["id"], "valid_from", chunk, F.lit(1), "earlier"
    )
    return numbered.select(
        "id", (F.col("earlier") + 1).alias("visit_no"), *visits.columns[1:]
    )


def compute_segment_travel_times(reports: DataFrame) -> DataFrame:
    """Compute travel time statistics and average delay gain for each pair of consecutive stops."""
    delay_gain = F.col("end_delay") - F.col("start_delay")
    durations = build_histogram(
        hops(build_stop_sequence(reports, "delay"), "delay"),
        SEGMENT_KEY,
        "duration_ms",
        F.sum(delay_gain).alias("gained"),
        F.count(delay_gain).alias("gains"),
    )
    totals = durations.groupBy(*SEGMENT_KEY).agg(
        F.sum("weight").alias("hop_count"),
        F.max("duration_ms").alias("max_ms"),
        F.try_divide(F.sum("gained"), F.sum("gains")).alias("average_delay_gain"),
    )
    medians = quantile(durations, SEGMENT_KEY, "duration_ms", MEDIAN_PERCENTILE)
    return totals.join(
        medians.withColumnRenamed("duration_ms", "median_ms"), SEGMENT_KEY
    ).select(*SEGMENT_KEY, "hop_count", "median_ms", "max_ms", "average_delay_gain")


def stop_headways(reports: DataFrame) -> DataFrame:
    """Summarise headways between consecutive arrivals per line, destination, stop and day."""
    group_keys = [*_SERVICE_KEY, "laststopid", "event_date"]
    arrival_counts = (
        filter_not_null(
            build_stop_sequence(reports, *_SERVICE_KEY).filter("arrived"), *_SERVICE_KEY
        )
        .withColumn("event_date", utc_day(F.col("lastupdate")))
        .groupBy(*group_keys, "lastupdate")
        .agg(F.count("*").alias("arrivals"))
    )

    def make_bin(gap: Column, weight: Column) -> Column:
        return F.struct(
            gap.cast("bigint").alias("gap_ms"), weight.cast("bigint").alias("weight")
        )

    # For simultaneous arrivals, one gets the gap since the previous arrival and the rest get 0.
    gap_bin = make_bin(F.col("gap_ms"), F.lit(1))
    zero_gap_bin = make_bin(F.lit(0), F.col("arrivals") - 1)
    histogram = (
        with_previous_unbounded(arrival_counts, group_keys, "lastupdate")
        .select(*group_keys, F.inline(F.array(gap_bin, zero_gap_bin)))
        .filter(F.col("gap_ms").isNotNull() & (F.col("weight") > 0))
        .groupBy(*group_keys, "gap_ms")
        .agg(F.sum("weight").alias("weight"))
    )
    return describe_gaps(histogram, group_keys).select(
        *group_keys,
        (F.col("gap_count") + 1).alias("arrival_count"),
        *(
            F.col(f"{name}_gap_ms").alias(f"{name}_headway_ms")
            for name in ("min", "median", "max")
        ),
    )


def vehicle_trips(reports: DataFrame) -> DataFrame:
    """Sessionise reports into trips by vehicle, line and destination, with start and end delays."""
    track = build_service_track(
        reports, *_SERVICE_KEY, "delay", "laststopid", by_chunk=True
    )
    agg_exprs = [
        F.max_by("delay", "lastupdate").alias("end_delay"),
        F.collect_set("laststopid").alias("stops"),
    ]
    # Each run segment explodes to one row per stop; count its reports on the first row only.
    first_row_report_count = F.when(
        F.zeroifnull("position") == 0, F.col("report_count")
    )
    return (
        find_run_segments(
            filter_not_null(track, *_SERVICE_KEY),
            _SERVICE_KEY,
            RECENT_WINDOW_MS,
            ["delay"],
            agg_exprs,
        )
        .select("*", F.posexplode_outer("stops").alias("position", "stop"))
        .groupBy("id", "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            *(F.max(column).alias(column) for column in _SERVICE_KEY),
            F.min_by("delay", "from_time").alias("start_delay"),
            F.max_by("end_delay", "from_time").alias("end_delay"),
            F.sum(first_row_report_count).alias("report_count"),
            F.count_distinct("stop").alias("stop_count"),
        )
    )


def build_legs(track: DataFrame, *columns: str) -> DataFrame:
    """Return reports with a recent predecessor, adding ``gap_ms`` and ``previous_<column>``."""
    return filter_not_null(
        with_previous(track, ["id"], "lastupdate", RECENT_WINDOW_MS, columns), "gap_ms"
    )


def leg_length_m() -> Column:
    """Return the distance in metres between a leg's previous and current positions."""
    return distance_m(
        F.col("previous_lat"), F.col("previous_lng"), F.col("lat"), F.col("lng")
    )


def is_position_jump(metres: Column) -> Column:
    """Return whether covering the distance in ``gap_ms`` exceeds the maximum plausible speed."""
    return metres * 1000 > F.col("gap_ms") * MAX_SPEED_M_PER_S


def compute_daily_distance(reports: DataFrame) -> DataFrame:
    """Sum distance and travel time per vehicle and day. Position jumps are counted separately."""
    track = filter_valid_positions(build_service_track(reports, "lat", "lng"))
    is_jump = is_position_jump(F.col("metres"))
    return (
        build_legs(track, "lat", "lng")
        .withColumn("metres", leg_length_m())
        .groupBy("id", utc_day(F.col("lastupdate")).alias("event_date"))
        .agg(
            F.count_if(~is_jump).alias("leg_count"),
            F.count_if(is_jump).alias("jump_count"),
            F.sum(F.when(is_jump, 0).otherwise(F.col("metres"))).alias("distance_m"),
            F.sum(F.when(is_jump, 0).otherwise(F.col("gap_ms"))).alias("duration_ms"),
        )
    )


def detect_bunching(reports: DataFrame, radius_m: float = 100) -> DataFrame:
    """Find nearby vehicle pairs per line and destination, counting their bunched 10 s slots."""
    columns = [*_SERVICE_KEY, "lat", "lng"]
    positions = (
        filter_valid_positions(build_service_track(reports, *columns))
        .groupBy("id", period_start(F.col("lastupdate"), TICK_MS).alias("slot"))
        .agg(*(F.max_by(column, "lastupdate").alias(column) for column in columns))
    )
    return (
        find_close_pairs(
            filter_not_null(positions, *_SERVICE_KEY), [*_SERVICE_KEY, "slot"], radius_m
        )
        .groupBy(*_SERVICE_KEY, "id_a", "id_b")
        .agg(
            F.count("*").alias("slot_count"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
    )


def train_stop_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each train's stop visits with their validity intervals and delays."""
    return build_train_stop_log(archive(spark, data_dir))


def segment_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times and delay gain between consecutive stops."""
    return compute_segment_travel_times(archive(spark, data_dir))


def stop_headways_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between consecutive vehicles of a line at each stop."""
    return stop_headways(archive(spark, data_dir))


def vehicle_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's trips with their start and end delays."""
    return vehicle_trips(archive(spark, data_dir))


def vehicle_daily_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily in-service distance for each vehicle."""
    return compute_daily_distance(archive(spark, data_dir))


def vehicle_bunching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with the same line and destination within 100 metres of each other."""
    return detect_bunching(archive(spark, data_dir))
