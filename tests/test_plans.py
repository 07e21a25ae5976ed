"""Physical plan tests for column pruning, predicate pushdown, and shuffle placement."""

import re

import pytest

from tardigrid import catalog
from tardigrid.operators.filters import active
from tardigrid.operators.graph import relax_edges
from tardigrid.plans.ingest import shred_reports_job
from tardigrid.plans.journeys import hops, stop_headways, build_stop_sequence
from tardigrid.plans.questions import get_distinct_headings, get_latest_two_timestamps
from tardigrid.plans.rhythm import compute_gap_statistics
from tardigrid.scratch import materialize
from tardigrid.sources.tables import (
    archive,
    capture_lines,
    feed_lines,
    read_typed_reports,
)
from tardigrid.sources.wire import parse_feed_reports
from tardigrid.streaming.windows import compute_sliding_sums


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def get_scanned_columns(plan_text: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("last_seen", set()),
        ("report_gap_stats", set()),
        ("delay_episodes", {"report_id", "delay"}),
        ("vehicle_daily_distance", {"report_id", "lat", "lng"}),
    ],
)
def test_archive_scans_prune_columns_and_push_down_filters(
    spark, rough_data, plan, name, columns
):
    plan_text = plan(catalog.jobs()[name](spark, rough_data))
    assert (
        get_scanned_columns(plan_text) == {"id", "isinactive", "lastupdate"} | columns
    )
    assert "EqualTo(isinactive,false)" in plan_text


def test_heading_filter_is_pushed_down_to_typed_table_scan(
    spark, rough_data, tmp_path, plan
):
    shred_reports_job(spark, rough_data, str(tmp_path / "feed"))
    plan_text = plan(
        get_distinct_headings(
            active(read_typed_reports(spark, f"{tmp_path}/feed/part=reports"))
        )
    )
    assert get_scanned_columns(plan_text) == {
        "id",
        "isinactive",
        "lastupdate",
        "bearing",
    }
    assert "Not(EqualTo(isinactive,true))" in plan_text
    assert "GreaterThanOrEqual(bearing,315.0)" in plan_text


def test_filters_do_not_duplicate_json_or_timestamp_parsing(spark, rough_data, plan):
    reports_df = parse_feed_reports(
        feed_lines(spark, rough_data), ["id", "isinactive", "lastupdate"]
    )
    plan_text = plan(get_latest_two_timestamps(active(reports_df)))
    assert (
        plan_text.count("from_json(StructField(attributes")
        == plan_text.count("[0-9]{1,13}")
        == 1
    )


@pytest.mark.parametrize("table", [feed_lines, capture_lines])
def test_raw_lines_are_never_shuffled(spark, rough_data, plan, table):
    assert "Exchange" not in plan(table(spark, rough_data))


def test_sliding_windows_aggregate_panes_before_exploding(spark, plan):
    reports_df = spark.createDataFrame(
        [], "lastupdate bigint, lineid int, delay double"
    )
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan(compute_sliding_sums(reports_df)), re.MULTILINE
    )
    assert "Expand" not in operators and operators.index("Exchange") < operators.index(
        "Generate"
    )


def test_relax_edges_joins_only_frontier_nodes(spark, plan):
    ids_df = spark.range(9)
    paths_df = ids_df.selectExpr(
        "id AS node", "id AS cost", "id AS goal", "id = 0 AS improved"
    )
    edges_df = ids_df.selectExpr("id AS source", "id + 1 AS target", "id AS cost")
    assert "EqualTo(improved,true)" in plan(
        relax_edges(materialize(paths_df), edges_df)
    )


def test_latest_two_timestamps_applies_partial_limit_before_shuffle(
    spark, rough_data, plan
):
    assert "row_number(), 2, Partial" in plan(
        get_latest_two_timestamps(archive(spark, rough_data))
    )


@pytest.mark.parametrize(
    "analysis",
    [compute_gap_statistics, stop_headways, lambda df: hops(build_stop_sequence(df))],
)
def test_chunk_interior_and_boundary_rows_reuse_exchange(
    spark, rough_data, plan, analysis
):
    result_df = analysis(archive(spark, rough_data))
    result_df.collect()
    [exchange_id] = re.findall(
        r"ReusedExchange \[Reuses operator id: (\d+)\]", plan(result_df)
    )
    assert re.search(
        rf"\({exchange_id}\) Exchange\n.*\n.*REPARTITION_BY_COL", plan(result_df)
    )
