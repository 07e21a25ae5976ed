"""Test the quality classifier's components against closed forms, and its held-out accuracy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tardigrid.llm import quality
from tardigrid.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
)
from tardigrid.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import corpus, make_edge_case_rows, read_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_statistics_are_computed_over_full_text():
    stats = dict(
        zip(STATISTIC_NAMES, compute_text_statistics(b"no no.\nno no.\nWAIT WAIT"))
    )
    assert np.expm1(stats["words"]) == pytest.approx(6)
    assert stats["upper_case"] ** 2 == pytest.approx(8 / 23)
    assert stats["doubled_words"] ** 2 == pytest.approx(1 / 6)
    assert stats["repeated_lines"] ** 2 == pytest.approx(1 / 3)
    assert compute_text_statistics(b"") == [0] * len(STATISTIC_NAMES)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(np.zeros(3), scales, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_decreasing_bins_by_weight():
    scores, probabilities = quality.fit_isotonic_curve(
        [(1, 0.0, 0), (1, 0.2, 1), (3, 1.8, 1), (2, 2.0, 2)]
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 0.5, 1], [0, 0.5, 1])


def test_distributed_fit_learns_circular_boundary_and_label_noise(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 500)
    rng = np.random.default_rng(2)
    points = np.zeros((4000, len(STATISTIC_NAMES)))
    points[:, :2] = rng.normal(size=(4000, 2))
    in_circle = np.hypot(points[:, 0], points[:, 1]) < 1.2
    labels = (rng.random(4000) < np.where(in_circle, 0.9, 0.2)).astype(int)
    stats_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "doc_id bigint, statistics array<double>"
    )
    labels_df = spark.createDataFrame(
        list(enumerate(labels.tolist()))[:3000], LABEL_SCHEMA
    )

    model = fit_quality_model(stats_df, labels_df, feature_count=128, bandwidth=0.2)
    features = model.features(points[:3000])
    gradient = (
        features.T @ (features @ model.weights - labels[:3000]) + 0.1 * model.weights
    )
    assert gradient == pytest.approx(0, abs=1e-6)
    scores = np.array(
        [score for _, score in sorted(collect_sorted_rows(model.score(stats_df)))]
    )[3000:]
    assert np.mean((scores >= 0.5) == in_circle[3000:]) > 0.93
    assert np.median(scores[in_circle[3000:]]) == pytest.approx(0.9, abs=0.05)
    assert np.median(scores[~in_circle[3000:]]) == pytest.approx(0.2, abs=0.05)


@pytest.mark.parametrize(
    ("judged", "score"),
    [
        ([], 0.5),
        ([(200, None), (None, 0), (77, 0)], 0.5),
        ([(200, 1), (200, 1), (-9, 1)], 1.0),
    ],
)
def test_edge_case_rows_and_labels_produce_valid_scores(spark, judged, score):
    stats_df = compute_document_statistics(corpus(spark, make_edge_case_rows()))
    model = fit_quality_model(
        stats_df, spark.createDataFrame(judged, LABEL_SCHEMA), feature_count=16
    )
    assert_rows_equal(
        model.score(stats_df), [(doc_id, score) for doc_id, _ in make_edge_case_rows()]
    )


def test_empty_input_produces_no_scores(spark):
    stats_df = compute_document_statistics(corpus(spark, []))
    model = fit_quality_model(
        stats_df, spark.createDataFrame([(1, 1)], LABEL_SCHEMA), feature_count=16
    )
    assert collect_sorted_rows(model.score(stats_df)) == []


def test_job_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored_rows = collect_sorted_rows(quality.quality_scores_job(spark, sample_dir))
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out = {
        i: predicted
        for i, is_held_out, _, predicted in scored_rows
        if is_held_out and i in labels
    }
    for label in (0, 1):
        assert (
            np.mean([held_out[i] == label for i in held_out if labels[i] == label])
            > 0.9
        )

    flipped_labels = [label ^ (doc_id in held_out) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": [*labels], "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(quality.quality_scores_job(spark, str(tmp_path)), scored_rows)
