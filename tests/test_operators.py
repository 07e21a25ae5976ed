"""Tests comparing the skew-handling operators with plain Python reference implementations."""

import heapq
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tardigrid.functions.geo import EARTH_RADIUS_M
from tardigrid.operators.crowds import is_skewed
from tardigrid.operators.graph import connected_components, find_nearest_goal
from tardigrid.operators.intervals import top_n_per_step
from tardigrid.operators.latest import build_service_track
from tardigrid.operators.lookup import LookupTable
from tardigrid.operators.ordered import (
    CHUNK_MS,
    with_previous_unbounded,
    with_quantile_buckets,
    with_preceding_max,
    with_next,
    with_previous,
    with_preceding_sum,
)
from tardigrid.operators.proximity import find_close_pairs
from tardigrid.operators.quantiles import build_histogram, quantile
from tardigrid.operators.runs import find_runs
from tests.comparison import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def series(dice) -> dict[str, list[tuple[int, int]]]:
    """Return random (position, value) pairs for each key, sorted by position."""
    sizes = {"hot": 400, "sparse": 12, "single": 1}
    return {
        key: [
            (pos, dice.randrange(-50, 50))
            for pos in sorted(dice.sample(range(-500, 500), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture
def table(spark, series):
    rows = [(key, *entry) for key, entries in series.items() for entry in entries]
    return spark.createDataFrame(rows, "key string, at bigint, value bigint")


@pytest.mark.parametrize("chunk_width", [1, 20, 10_000])
@pytest.mark.parametrize(("operator", "step"), [(with_previous, 1), (with_next, -1)])
def test_bounded_lag_and_lead_cross_chunk_boundaries(
    table, series, operator, step, chunk_width
):
    unit_ms = CHUNK_MS // chunk_width
    expected = []
    for key, entries in series.items():
        for (pos, value), (other_pos, other_value) in zip(
            entries[::step], [(1e9, 0), *entries[::step]]
        ):
            gap = abs(pos - other_pos)
            neighbour = (other_value, gap * unit_ms) if gap <= 3 else (None, None)
            expected.append((key, pos * unit_ms, value, *neighbour))
    scaled_df = table.withColumn("at", F.col("at") * unit_ms)
    assert_rows_equal(
        operator(scaled_df, ["key"], "at", 3 * unit_ms, ["value"]), expected
    )


@pytest.mark.parametrize("chunk_width", [1, 20, 10_000])
def test_unbounded_lag_crosses_chunk_boundaries(table, series, chunk_width):
    unit_ms = CHUNK_MS // chunk_width
    expected = [
        (key, pos * unit_ms, value, None, None)
        for key, [(pos, value), *_] in series.items()
    ]
    expected += [
        (key, pos * unit_ms, value, prev_value, (pos - prev_pos) * unit_ms)
        for key, entries in series.items()
        for (prev_pos, prev_value), (pos, value) in itertools.pairwise(entries)
    ]
    scaled_df = table.withColumn("at", F.col("at") * unit_ms)
    assert_rows_equal(
        with_previous_unbounded(scaled_df, ["key"], "at", ["value"]), expected
    )


@pytest.mark.parametrize(
    ("operator", "fold"),
    [
        (with_preceding_sum, sum),
        (with_preceding_max, lambda values: max(values, default=None)),
    ],
)
def test_running_aggregates_cross_chunk_boundaries(table, series, operator, fold):
    chunked_df = with_quantile_buckets(table, F.col("at"), "chunk")
    result_df = operator(
        chunked_df, ["key"], "at", F.col("chunk"), F.col("value"), "running"
    )
    expected = [
        (key, pos, fold(value for _, value in entries[:index]))
        for key, entries in series.items()
        for index, (pos, _) in enumerate(entries)
    ]
    assert_rows_equal(result_df.select("key", "at", "running"), expected)


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    bucketed_df = with_quantile_buckets(
        spark.range(10_000), F.pow("id", 4), "chunk", 10
    )
    sizes = [
        size for _, size in collect_sorted_rows(bucketed_df.groupBy("chunk").count())
    ]
    assert len(sizes) == 10 and max(sizes) < 1500


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_quantiles_are_exact(table, series, percent):
    result_df = quantile(
        build_histogram(table, ["key"], "value"), ["key"], "value", percent
    )
    sorted_values = {
        key: sorted(value for _, value in entries) for key, entries in series.items()
    }
    expected = [
        (key, values[math.ceil(len(values) * percent / 100) - 1], len(values))
        for key, values in sorted_values.items()
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("max_gap_ms", [None, CHUNK_MS // 5])
def test_runs_cross_chunk_boundaries(spark, dice, max_gap_ms):
    gaps = [1, 1000, *[CHUNK_MS // 5] * 20, CHUNK_MS // 5 + 1, 3 * CHUNK_MS]
    track_rows, expected = [], []
    for vehicle_id, change_probability in (("steady", 0.02), ("restless", 0.6)):
        time, state, runs = 0, None, []
        for _ in range(300):
            gap, prev_state = dice.choice(gaps), state
            time += gap
            state = (
                dice.choice((None, 1, 2))
                if dice.random() < change_probability
                else state
            )
            if not runs or state != prev_state or gap > (max_gap_ms or math.inf):
                runs.append([])
            runs[-1].append(
                (vehicle_id, time, state, dice.randrange(99), dice.randrange(99))
            )
        for run, next_run in zip(runs, [*runs[1:], None]):
            track_rows += run
            boundaries = (run[0][1], run[-1][1], next_run and next_run[0][1])
            expected.append(
                (
                    vehicle_id,
                    *boundaries,
                    len(run),
                    run[0][3],
                    max(row[4] for row in run),
                )
            )
    track_df = spark.createDataFrame(
        track_rows, "id string, lastupdate bigint, state int, a int, b int"
    )
    result_df = find_runs(
        track_df, ["state"], max_gap_ms, opening=["a"], greatest=["b"]
    )
    time_columns = ("start_time", "end_time", "next_time")
    assert_rows_equal(
        result_df.select("id", *time_columns, "report_count", "a", "b"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    lookup_df = spark.range(1, 40).selectExpr("id as key", "id * 2 as double")
    facts_df = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 50, 7)) as key"
    )
    salted_df = LookupTable(lookup_df, ["key"], broadcast_rows=0).join(facts_df, how)
    assert_rows_equal(salted_df, facts_df.join(lookup_df, "key", how))


def test_top_n_per_step_matches_brute_force(spark, dice):
    starts = [dice.choice((1024, 2048, dice.randrange(1000, 4000))) for _ in range(300)]
    lengths = (0, 1, 2, 31, 32, 33, 64, 70, 1023, 1024, 1100, 2500)
    intervals = [
        (name, dice.randrange(99), start, start + dice.choice(lengths))
        for name, start in enumerate(starts)
    ]
    steps = dice.sample(range(1000, 7000), 5000)
    result_df = top_n_per_step(
        spark.createDataFrame(
            intervals, "name int, score int, from_step bigint, until_step bigint"
        ),
        spark.createDataFrame([(step,) for step in steps], "step bigint"),
        [F.desc("score"), F.asc("name")],
        count=3,
        longest=2500,
    )
    expected = []
    for step in steps:
        candidates = sorted(
            (-score, name)
            for name, score, start, end in intervals
            if start <= step < end
        )
        expected += [
            (step, rank, name) for rank, (_, name) in enumerate(candidates[:3], 1)
        ]
    assert_rows_equal(result_df.select("step", "place", "name"), expected)


def great_circle_distance_m(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


@pytest.mark.parametrize("block_size", [4, 1000])
def test_close_pairs_are_found_once_including_pole_and_antimeridian(
    spark, dice, block_size
):
    locations = [
        (38 + dice.random() / 100, -46 + dice.random() / 100) for _ in range(300)
    ]
    locations += [
        (90 - dice.random() / 500, dice.uniform(-180, 180)) for _ in range(40)
    ]
    locations += [
        (dice.random() / 500, sign * 179.9998) for sign in (1, -1) for _ in range(20)
    ]
    locations += [(10.0, 10.0)] * 30
    points = [(i % 2, f"v{i}", *location) for i, location in enumerate(locations)]
    points_df = spark.createDataFrame(
        points, "line int, id string, lat double, lng double"
    )
    expected = [
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(sorted(points), 2)
        if a[0] == b[0] and great_circle_distance_m(a[2:], b[2:]) <= 100
    ]
    assert_rows_equal(find_close_pairs(points_df, ["line"], 100, block_size), expected)


def test_connected_components_handles_long_chains_and_hubs(spark, dice):
    chain = dice.sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(400, 450)),
        (600, 600),
    ]
    expected = [(node, -100) for node in chain] + [(600, 600), (700, 700)]
    expected += [(node, 400) for node in (500, *range(400, 450))]
    result_df = connected_components(
        spark.createDataFrame([(node,) for node, _ in expected], "node int"),
        spark.createDataFrame(edges, "source int, target int"),
    )
    assert_rows_equal(result_df, expected)


def test_nearest_goals_match_dijkstra(spark, dice):
    pairs = {(node + 1, node) for node in range(40)}
    pairs |= {tuple(dice.sample(range(25, 70), 2)) for _ in range(70)}
    edges = [(source, target, dice.randint(1, 3)) for source, target in sorted(pairs)]
    goals = (0, 50, 60, 99)
    shortest_paths = {}
    queue = [(0, goal, goal) for goal in goals]
    while queue:
        cost, goal, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (node, cost, goal)
            for source, _, weight in (edge for edge in edges if edge[1] == node):
                heapq.heappush(queue, (cost + weight, goal, source))
    result_df = find_nearest_goal(
        spark.createDataFrame(edges, "source int, target int, cost bigint"),
        spark.createDataFrame([(goal,) for goal in goals], "node int"),
    )
    assert_rows_equal(
        result_df.select("node", "cost", "goal"), list(shortest_paths.values())
    )


@pytest.mark.parametrize("hot", ["7", None])
def test_is_skewed_flags_hot_key_with_few_false_positives(spark, hot):
    keys = [(str(i),) for i in range(2_000)] + [(hot,)] * 500
    keys_df = spark.createDataFrame(keys, "key string")
    is_hot_key = is_skewed(keys_df, "key")
    unskewed_rows = collect_sorted_rows(keys_df.filter(~is_hot_key))
    assert (hot,) not in unskewed_rows and len(unskewed_rows) > 1_800
    assert_rows_equal(
        unskewed_rows + collect_sorted_rows(keys_df.filter(is_hot_key)), keys
    )


@pytest.mark.parametrize(("scattered", "stuck"), [(0, 0), (3_000, 0), (3_000, 1_000)])
def test_partitioning_service_track_by_chunk_preserves_rows(
    spark, dice, scattered, stuck
):
    vehicle_ids = [None, "", *map(str, range(200))]
    timestamps = [None, 0, 1, CHUNK_MS - 1, CHUNK_MS, 5 * CHUNK_MS]
    report_keys = [
        (dice.choice(vehicle_ids), dice.choice(timestamps)) for _ in range(scattered)
    ]
    rows = [
        (
            dice.choice([report_id] * 9 + [None]),
            *report_key,
            dice.choice(["false"] * 8 + ["true", None]),
            dice.choice([None, 0.0, 1.5, 4.0]),
        )
        for report_id, report_key in enumerate(report_keys + [("1", 1)] * stuck)
    ]
    reports_df = spark.createDataFrame(
        rows + rows[::7],
        "report_id bigint, id string, lastupdate bigint, isinactive string, delay double",
    )
    chunked_df = build_service_track(reports_df, "delay", by_chunk=True)
    assert_rows_equal(
        chunked_df.drop("chunk"), build_service_track(reports_df, "delay")
    )
