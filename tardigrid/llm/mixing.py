"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count. Its documents are repeated once for every full epoch
that fits in the target. The remaining words come from an unequal-probability sample: each document
is ranked by its random odds divided by its inclusion odds, and the lowest ranks are selected until
the sample reaches the fixed size implied by the inclusion probabilities. When that size is measured
in words, a source misses its target by at most half a document.

The sampling plan has one row per source and determines each document's copy count independently,
so text is never shuffled and no source is ranked in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardigrid.functions.values import text_join_key
from tardigrid.llm.corpus import (
    WHITESPACE_CHARS,
    doc_id,
    documents,
    text_hash,
    sanitize_text,
)
from tardigrid.operators.lookup import LookupTable
from tardigrid.operators.ordered import with_preceding_sum
from tardigrid.scratch import materialize
from tardigrid.session import get_shuffle_partitions

# Join key holding a digest of the source name: non-null and fixed-width for names of any length.
_SOURCE_KEY = "source_key"


def _source() -> Column:
    return F.col("source").cast("string")


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    matches = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit(list(weights))[index % len(weights)]


class SourceMix:
    """A sampling plan that allocates ``total_share`` of the words in ``docs`` across its sources.

    ``weight`` is an expression over the per-source table, which has ``source`` and ``source_size``.
    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the
    others by weight. Inclusion probabilities are proportional to document size raised to
    ``size_exponent``, capped at 1. With ``fix_documents``, a sample has a fixed document count
    rather than word count and meets its target only in expectation. Random odds are derived from
    ``seed``, the ID and the text, so results are deterministic regardless of partitioning.

    Null is treated as its own source. Sources with a null or non-positive weight contribute
    nothing. Null or blank texts have size 0 and appear only in their source's full epochs. Rows
    with the same source, ID and text are sampled identically, and IDs may be null. Empty input
    gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        total_share: float = 1.0,
        max_epochs: float = 2.0,
        size_exponent: float = 0.5,
        fix_documents: bool = False,
        seed: int = 0,
    ):
        self._unit = F.lit(1) if fix_documents else F.col("size")
        self._docs = docs
        self._size_exponent = size_exponent
        self._seed = seed
        self._sizes = materialize(docs.select(doc_id(), _source(), *self._measures()))
        size_histogram = materialize(
            self._sizes.groupBy(_SOURCE_KEY, "source", "size").count()
        )
        targets = LookupTable(
            _compute_source_targets(size_histogram, weight, total_share, max_epochs),
            [_SOURCE_KEY],
        )
        scaled_targets = LookupTable(
            targets.table.join(
                self._scales(size_histogram, targets), _SOURCE_KEY, "left"
            ),
            [_SOURCE_KEY],
        )
        self._plan = LookupTable(
            scaled_targets.table.join(
                self._cutoffs(scaled_targets), _SOURCE_KEY, "left"
            ),
            [_SOURCE_KEY],
        )

    def allocation(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and the words ``taken``."""
        return self._plan.join(self._sizes).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (self._copies() * F.col("size")).alias("taken"),
            "source",
            self._copies().alias("copies"),
            self._inclusion().alias("inclusion"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all columns, each repeated according to its copy count."""
        docs_with_plan = self._plan.join(
            self._docs.select(F.struct("*").alias("row"), *self._measures())
        )
        repeats = F.explode(F.array_repeat(F.lit(0), self._copies().cast("int")))
        return docs_with_plan.select("row", repeats).select("row.*")

    def _measures(self) -> list[Column]:
        join_key = text_join_key(_source())
        word_count = F.regexp_count(
            sanitize_text(), F.lit(f"[^{WHITESPACE_CHARS}]+")
        ).cast("bigint")
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), doc_id(), text_hash()), 12
        )
        return [
            join_key.alias(_SOURCE_KEY),
            word_count.alias("size"),
            ((random_bits + 0.5) / 2**52).alias("draw"),
        ]

    def _importance(self) -> Column:
        return F.when(F.col("size") > 0, F.pow("size", self._size_exponent))

    def _inclusion(self) -> Column:
        return F.least(F.lit(1.0), F.zeroifnull(F.col("scale") * self._importance()))

    def _rank(self) -> Column:
        """Return the Pareto rank: zero if the inclusion probability is 1, and null if it is 0."""
        draw = F.col("draw")
        inclusion_prob = self._inclusion()
        return F.try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)

    def _copies(self) -> Column:
        return F.col("whole_copies") + F.when(
            self._rank() <= F.col("cutoff"), 1
        ).otherwise(0)

    def _scales(self, size_histogram: DataFrame, targets: LookupTable) -> DataFrame:
        """Compute each source's importance scale factor and sample ``quota``.

        The scale is chosen so that the expected number of sampled words equals ``missing``. The
        window runs over distinct sizes, of which ``n`` words can produce at most ``sqrt(2 n)``.
        """
        word_count = F.col("count") * F.col("size")
        expected_docs = F.col("count") * self._inclusion()
        mean_odds = F.try_divide(
            F.sum(expected_docs), F.sum(F.col("count") - expected_docs)
        ).alias("mean_odds")
        scale = _water_filling_level(
            [_SOURCE_KEY], F.col("missing"), word_count, word_count * self._importance()
        )
        return (
            targets.join(size_histogram.filter("size > 0"))
            .withColumn("scale", scale)
            .groupBy(_SOURCE_KEY, "scale")
            .agg(F.sum(expected_docs * self._unit).alias("quota"), mean_odds)
        )

    def _cutoffs(self, scaled_targets: LookupTable) -> DataFrame:
        """Compute the rank cutoff that brings each source's sample closest to its quota.

        A rank multiplied by the source's mean odds approximates the odds of a uniform draw. This is
        used to split each source into evenly sized buckets, one per task.
        """
        ranks = (
            scaled_targets.join(self._sizes)
            .withColumn("rank", self._rank())
            .filter(F.col("rank").isNotNull())
            .groupBy(_SOURCE_KEY, "quota", "mean_odds", "rank")
            .agg(F.sum(self._unit).alias("units"))
        )
        quantile = 1 - 1 / (1 + F.col("rank") * F.col("mean_odds"))
        bucket = F.floor(quantile * get_shuffle_partitions(ranks.sparkSession))
        return (
            with_preceding_sum(
                ranks, [_SOURCE_KEY], "rank", bucket, F.col("units"), "before"
            )
            .filter("before + units / 2 <= quota")
            .groupBy(_SOURCE_KEY)
            .agg(F.max("rank").alias("cutoff"))
        )


def _compute_source_targets(
    size_histogram: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, number of full epochs and remaining words to sample."""
    source_size = F.col("source_size")
    return (
        size_histogram.groupBy(_SOURCE_KEY, "source")
        .agg(F.sum(F.col("count") * F.col("size")).alias("source_size"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "cap",
            F.when(F.col("weight") > 0, source_size * float(max_epochs)).otherwise(0.0),
        )
        .withColumn(
            "budget", F.sum(source_size).over(Window.partitionBy()) * total_share
        )
        .withColumn(
            "level",
            _water_filling_level([], F.col("budget"), F.col("cap"), F.col("weight")),
        )
        .withColumn("target", F.least("cap", F.zeroifnull("level") * F.col("weight")))
        .withColumn(
            "whole_copies", F.zeroifnull(F.floor(F.try_divide("target", source_size)))
        )
        .withColumn(
            "missing",
            F.greatest(F.col("target") - F.col("whole_copies") * source_size, F.lit(0)),
        )
        .select(_SOURCE_KEY, source_size, "target", "whole_copies", "missing")
    )


def _water_filling_level(
    keys: list[str], budget: Column, cap: Column, slope: Column
) -> Column:
    """Solve for the level at which ``least(cap, level * slope)`` sums to the budget in each group.

    Each row computes a candidate assuming that exactly the rows that saturate before it are capped.
    Wrong candidates underestimate the level, so the maximum is correct and no iteration is needed.
    """
    group_window = Window.partitionBy(*keys)
    unsaturated_window = group_window.orderBy(F.try_divide(cap, slope).desc())
    saturated_total = F.sum(cap).over(group_window) - F.sum(cap).over(
        unsaturated_window
    )
    return F.max(
        F.try_divide(budget - saturated_total, F.sum(slope).over(unsaturated_window))
    ).over(group_window)


def build_standard_mix(docs: DataFrame) -> SourceMix:
    """Build a 1.5-epoch mix with round-robin weights 3, 1 and 2, capped at 2 epochs per source."""
    return SourceMix(docs, cyclic_weights(3, 1, 2), total_share=1.5, max_epochs=2)


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return build_standard_mix(documents(spark, data_dir)).allocation()
