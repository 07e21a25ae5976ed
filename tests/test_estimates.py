"""Test that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tardigrid import catalog
from tardigrid.plans import estimates
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "rough", "empty"])
def data_dir(request, data_root, rough_data, empty_data) -> str:
    data_dirs = {
        "sample": str(data_root / "sf0.1"),
        "rough": rough_data,
        "empty": empty_data,
    }
    return data_dirs[request.param]


def query_exact_rows(data_dir: str, view: str, query: str) -> list[tuple]:
    return collect_sorted_rows(
        run_sql(data_dir, f"FROM ({catalog.get_job_sql(view)}) {query}")
    )


def test_vehicle_counts_are_within_five_percent(spark, data_dir):
    periods = {
        "hour": "hour_start",
        "day": "hour_start // 86400000 * 86400000",
        "all": "max(NULL)",
    }
    expected = {
        (level, start): counts
        for level, period in periods.items()
        for start, *counts in query_exact_rows(
            data_dir,
            "attributable",
            f"SELECT {period}, count(DISTINCT id), count(DISTINCT id) FILTER (delay > 0) "
            "WHERE isinactive = 'false' GROUP BY ALL",
        )
    }
    actual = collect_sorted_rows(estimates.approx_vehicle_counts_job(spark, data_dir))
    assert collect_sorted_rows([row[:2] for row in actual]) == collect_sorted_rows(
        list(expected)
    )
    for level, start, *counts in actual:
        assert counts == pytest.approx(expected[level, start], rel=0.05, abs=2)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = query_exact_rows(
        data_dir,
        "archived",
        "SELECT lineid, epoch_ms(lastupdate)::DATE, list(delay ORDER BY delay) "
        "WHERE isinactive = 'false' AND lastupdate IS NOT NULL AND delay IS NOT NULL GROUP BY ALL",
    )
    actual = collect_sorted_rows(estimates.approx_delay_quantiles_job(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (line, day, len(delays)) for line, day, delays in groups
    ]
    for (_, _, count, *quantiles), (_, _, delays) in zip(actual, groups):
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert bisect_left(delays, value) <= (probability + 0.005) * count
            assert bisect_right(delays, value) >= (probability - 0.005) * count


def test_detects_heavy_hitter_vehicles_within_error_bounds(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        "attributable",
        "SELECT hour_start, id, count(*), (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT "
        "GROUP BY hour_start, id",
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_chatty_vehicles_job(spark, data_dir)
    )
    heavy_hitters = {row[:2]: row[2:] for row in approx_rows}
    assert len(heavy_hitters) == len(approx_rows)
    assert set(heavy_hitters) <= {row[:2] for row in exact_rows}
    for hour, vehicle_id, count, total in exact_rows:
        if (hour, vehicle_id) in heavy_hitters:
            assert count >= 0.04 * total
            assert heavy_hitters[hour, vehicle_id] == (
                pytest.approx(count, abs=total / 100),
                total,
            )
        else:
            assert count <= 0.05 * total


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    reports = spark.range(200_000).selectExpr(
        "case when id % 1000 < 51 then 'loud' when id % 1000 < 90 then 'busy' "
        "else string(id) end as id",
        "0L as lastupdate",
        "'false' as isinactive",
        "1d as delay",
    )
    [(_, vehicle_id, count, _)] = collect_sorted_rows(
        estimates.find_heavy_hitters(reports)
    )
    assert (vehicle_id, count) == ("loud", pytest.approx(10_200, abs=2_000))
    for _, _, *counts in collect_sorted_rows(
        estimates.estimate_vehicle_counts(reports)
    ):
        assert counts == pytest.approx([182_002] * 2, rel=0.05)
