"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to
a fixed-size linear system. Each partition computes partial sums of the normal equations, so all
labelled rows are used without collecting them to the driver. Isotonic regression then maps scores
to probabilities. To avoid label leakage, it is fitted on leave-one-out scores, which have a closed
form for ridge regression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.llm.arrays import to_bytes, to_matrix
from tardigrid.llm.corpus import doc_id, documents, is_held_out, labels, select_texts
from tardigrid.llm.tasks import Columns, derive_columns, map_partitions
from tardigrid.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tardigrid.scratch import materialize

# Each task emits a full matrix, so it needs enough examples to amortise that cost.
_EXAMPLES_PER_TASK = 20_000
_NUM_SCORE_BINS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map that approximates a Gaussian kernel, with an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), count)) / length_scales[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * math.pi, count))

    @property
    def width(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Replace ``statistics`` from :func:`compute_document_statistics` with a 0-1 ``score``."""

        def score_batch(values: pa.Array) -> Columns:
            ridge_scores = self.features(to_matrix(values)) @ self.weights
            return {"score": np.interp(ridge_scores, self.scores, self.probabilities)}

        return derive_columns(statistics, ["statistics"], score_batch, "score double")


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each ``doc_id`` with its text ``statistics``, the model's only input.

    Returns one row per input row, including null and duplicate ids. Null text is treated as empty.
    """

    def compute_batch(texts: pa.Array) -> Columns:
        return {
            "statistics": [compute_text_statistics(text) for text in to_bytes(texts)]
        }

    return materialize(
        derive_columns(
            select_texts(docs), ["text"], compute_batch, "statistics array<double>"
        )
    )


def fit_quality_model(
    statistics: DataFrame,
    labels_df: DataFrame,
    feature_count: int = 512,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the binary ``quality`` labels (0 or 1) in ``labels_df``.

    Statistics are standardised over all documents, and ``bandwidth`` is the kernel width in units
    of a typical document's distance from the mean. Null labels and labels with a null or unknown
    id are ignored, and multiple labels for an id are averaged. With no labels every score is 0.5,
    and if all labels are equal, every score equals that label.
    """
    mean, std = _compute_mean_and_std(statistics)
    length_scales = std * bandwidth * math.sqrt(len(STATISTIC_NAMES))
    features = FourierFeatures.draw(mean, length_scales, feature_count, seed)
    mean_labels = (
        labels_df.groupBy(doc_id()).agg(F.avg("quality").alias("label")).dropna()
    )
    examples = materialize(
        statistics.join(mean_labels, "doc_id").select("statistics", "label")
    )

    system = _build_normal_equations(examples, features)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock after forking a JVM.
    inverse = np.linalg.pinv(
        system[:, :-1] + penalty * np.eye(features.width), hermitian=True
    )
    weights = inverse @ system[:, -1]

    def compute_loo_scores(values: pa.Array, label: pa.Array) -> Columns:
        feature_matrix = features(to_matrix(values))
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        score = (feature_matrix @ weights - leverage * label.to_numpy()) / (
            1 - leverage
        )
        return {"score": score, "label": label}

    loo_scores = derive_columns(
        examples,
        ["statistics", "label"],
        compute_loo_scores,
        "score double, label double",
    )
    return QualityModel(features, weights, *fit_isotonic_curve(_bin_scores(loo_scores)))


def _compute_mean_and_std(statistics: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation. Constant statistics get a std of 1."""
    columns = [F.col("statistics")[index] for index in range(len(STATISTIC_NAMES))]
    moments = [
        F.array(*(F.zeroifnull(agg_fn(col)) for col in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    ]
    mean, std = map(np.array, statistics.agg(*moments).first())
    return mean, np.where(std > 1e-9, std, 1.0)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix of the features, augmented with a column of feature-label products.

    Partial sums are merged by matrix row on the executors, so only the final matrix is collected.
    """
    shape = (features.width, features.width + 1)
    schema = "row int, sums array<double>"

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        system = np.zeros(shape)
        for batch in batches:
            feature_matrix = features(to_matrix(batch["statistics"]))
            system += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy()]
            )
        yield {"row": range(len(system)), "sums": list(system)}

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        system = np.zeros(shape)
        for batch in batches:
            np.add.at(system, batch["row"].to_numpy(), to_matrix(batch["sums"]))
        rows = np.flatnonzero(system.any(axis=1))
        yield {"row": rows, "sums": list(system[rows])}

    num_tasks = max(1, math.ceil(examples.count() / _EXAMPLES_PER_TASK))
    partial_sums = map_partitions(
        examples.coalesce(num_tasks), compute_partial_sums, schema
    )
    system = np.zeros(shape)
    for row, sums in map_partitions(
        partial_sums.repartition("row"), merge_partial_sums, schema
    ).collect():
        system[row] = sums
    return system


def _bin_scores(scored: DataFrame) -> list[tuple[int, float, float]]:
    """Return the count, score sum and label sum of each fixed-width bin, ordered by score."""
    score = F.least(F.greatest("score", F.lit(-0.5)), F.lit(1.5))
    bins = scored.groupBy(F.floor(score * _NUM_SCORE_BINS))
    totals = bins.agg(F.count("*"), F.sum(score), F.sum("label")).collect()
    return [tuple(row[1:]) for row in sorted(totals)]


def fit_isotonic_curve(
    bins: list[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) and return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in np.array(bins or [(1, 0.5, 0.5)], float):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, scores, positives = np.array(pools).T
    return scores / counts, positives / counts


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on the labels of two thirds of the ids."""
    statistics = compute_document_statistics(documents(spark, data_dir))
    model = fit_quality_model(
        statistics, labels(spark, data_dir).filter(~is_held_out())
    )
    return model.score(statistics).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
