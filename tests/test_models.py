"""Tests for the models: holdout accuracy, detection of injected faults, and cluster quality."""

import random

import numpy as np
import pytest

from tardigrid import catalog
from tardigrid.functions.clock import DAY_MS
from tardigrid.plans.faults import faulty_unit_detection_job
from tardigrid.plans.models import delay_hotspot_clusters_job, travel_time_forecast_job
from tests.comparison import (
    assert_rows_equal,
    collect_sorted_rows,
    collect_rows,
    run_sql,
)
from tests.samples import make_archive_rows, report, write_tables


def get_train_test_hops(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the training hops (ending before the last day) and test hops (starting on it)."""
    columns = ["id", "start_time", "from_stop", "to_stop", "duration_ms"]
    hops = collect_sorted_rows(
        run_sql(data_dir, catalog.get_job_sql("hops")).select(columns)
    )
    last_day_start = max((hop[1] for hop in hops), default=0) // DAY_MS * DAY_MS
    train_hops = [hop for hop in hops if hop[1] + hop[4] < last_day_start]
    return train_hops, [hop for hop in hops if hop[1] >= last_day_start]


def test_forecast_beats_median_baseline_on_holdout_day(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    train_hops, test_hops = get_train_test_hops(data_dir)
    forecast_rows = collect_sorted_rows(travel_time_forecast_job(spark, data_dir))
    assert len(train_hops) >= 3000
    assert_rows_equal([row[:5] for row in forecast_rows], test_hops)
    actual, predicted = np.array([row[4:] for row in forecast_rows]).T
    median = np.median([hop[4] for hop in train_hops])
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - median).mean()


@pytest.mark.parametrize("data", ["rough_data", "empty_data"])
def test_every_holdout_hop_has_positive_prediction(request, spark, data):
    data_dir = request.getfixturevalue(data)
    forecast_rows = collect_sorted_rows(travel_time_forecast_job(spark, data_dir))
    assert_rows_equal(
        [row[:5] for row in forecast_rows], get_train_test_hops(data_dir)[1]
    )
    assert all(0 < row[5] < float("inf") for row in forecast_rows)


def test_holdout_day_does_not_leak_into_training(spark, tmp_path):
    def get_predictions(hop_ms: int) -> list[tuple]:
        trips = [("a", -DAY_MS, 60_000), ("b", -hop_ms - 1, hop_ms), ("c", 0, hop_ms)]
        reports = [
            report(vehicle_id, start + stop * duration_ms, laststopid=stop)
            for vehicle_id, start, duration_ms in trips
            for stop in range(6)
        ]
        data_dir = write_tables(
            tmp_path / str(hop_ms), reports=make_archive_rows(reports)
        )
        forecast_df = travel_time_forecast_job(spark, data_dir)
        return collect_sorted_rows(
            forecast_df.select("id", "from_stop", "predicted_ms")
        )

    short_hop_predictions = get_predictions(20_000)
    assert len(short_hop_predictions) == 7
    assert short_hop_predictions == get_predictions(170_000)


@pytest.mark.parametrize("data", ["sample", "rough"])
def test_hotspot_clusters_converge_with_correct_point_counts(
    spark, data_root, rough_data, data
):
    data_dir = rough_data if data == "rough" else str(data_root / "sf0.01")
    delayed_sql = (
        f"SELECT lat, lng FROM ({catalog.get_job_sql('positions')}) WHERE delay > 0"
    )
    points = np.array(collect_sorted_rows(run_sql(data_dir, delayed_sql)))
    clusters = sorted(collect_sorted_rows(delay_hotspot_clusters_job(spark, data_dir)))
    centroids = [row[1:3] for row in clusters]
    assert [row[0] for row in clusters] == list(range(1, 9))
    assert centroids == sorted(centroids)
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    points_by_cluster = [
        points[squared_distances.argmin(axis=1) == index] for index in range(8)
    ]
    assert [row[3] for row in clusters] == [
        len(members) for members in points_by_cluster
    ]
    next_iteration_cost = sum(
        ((members - members.mean(axis=0)) ** 2).sum() for members in points_by_cluster
    )
    assert next_iteration_cost >= 0.99 * squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("places", [0, 3, 8])
def test_up_to_eight_locations_get_one_cluster_each(spark, tmp_path, places):
    reports = [
        report(vehicle_id, location, delay=1.0, lat=float(location))
        for location in range(places)
        for vehicle_id in "ab"
    ]
    clusters_df = delay_hotspot_clusters_job(
        spark, write_tables(tmp_path, reports=make_archive_rows(reports))
    )
    assert clusters_df.dtypes[::3] == [("cluster", "int"), ("report_count", "bigint")]
    assert collect_sorted_rows(clusters_df) == [
        (location + 1, location, -46.0, 2) for location in range(places)
    ]


def test_skewed_locations_still_produce_eight_clusters(spark, tmp_path):
    reports = [
        report(at=offset_ms, delay=1.0, lat=38 + min(offset_ms, 8) * 1e-9)
        for offset_ms in range(5000)
    ]
    clusters_df = delay_hotspot_clusters_job(
        spark, write_tables(tmp_path, reports=make_archive_rows(reports))
    )
    counts = [row[3] for row in collect_sorted_rows(clusters_df)]
    assert len(counts) == 8 and sum(counts) == 5000


def simulate_trip(rng: random.Random, vehicle_id: str) -> list[dict]:
    """Generate a northbound trip with rare random faults; a fault named by the ID is frequent."""

    def should_inject(symptom: str) -> bool:
        return rng.random() < (0.5 if symptom == vehicle_id else 0.01)

    reports, offset_ms, lat = [], 0, 38.0
    for i in range(150):
        offset_ms += (
            1000
            if should_inject("flooding")
            else 40_000 if should_inject("dropouts") else 10_000
        )
        lat += (
            0
            if should_inject("frozen_position")
            else 0.05 if should_inject("position_jumps") else 0.0006
        )
        bearing = (
            405.0
            if should_inject("impossible_bearing")
            else 180.0 if should_inject("wrong_bearing") else 0.0
        )
        record = report(
            vehicle_id, offset_ms, lat=lat, bearing=bearing, laststopid=i // 3
        )
        record |= {"lat": 999.0} if should_inject("impossible_position") else {}
        record |= {"lastupdate": "soon"} if should_inject("unreadable_time") else {}
        reports.append(record)
    return reports


def test_injected_faults_rank_highest_with_correct_symptoms(spark, tmp_path):
    rng = random.Random(5)
    faults = {
        "flooding",
        "dropouts",
        "frozen_position",
        "position_jumps",
        "wrong_bearing",
    }
    faults |= {"impossible_bearing", "impossible_position", "unreadable_time"}
    vehicle_ids = [*sorted(faults), *map(str, range(60))]
    reports = [
        record
        for vehicle_id in vehicle_ids
        for record in simulate_trip(rng, vehicle_id)
    ]
    reports.append(report("slipped once", bearing=405.0))
    data_dir = write_tables(tmp_path, reports=make_archive_rows(reports))
    ranking = faulty_unit_detection_job(spark, data_dir).collect()
    assert sorted(row.id for row in ranking) == sorted([*vehicle_ids, "slipped once"])
    assert [row.score for row in ranking if row.id == "slipped once"] == [0]
    assert {(row.id, row.symptom) for row in ranking if row.suspect} == set(
        zip(faults, faults)
    )
    assert {row.id for row in ranking[: len(faults)]} == faults
    for row in ranking:
        assert row.place == 1 + sum(other.score > row.score for other in ranking)


def test_fault_scores_are_finite_on_dirty_data(spark, rough_data, empty_data):
    scores = collect_rows(faulty_unit_detection_job(spark, rough_data).select("score"))
    assert scores and all(0 <= score < float("inf") for (score,) in scores)
    assert faulty_unit_detection_job(spark, empty_data).isEmpty()
