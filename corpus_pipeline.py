"""Turn raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized as Parquet, so losing an executor recomputes at most part of one stage.
All stages except the last preserve their input columns, regardless of column names.

Null text is treated as empty, ids and sources are nullable, and empty input yields empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardigrid.llm import bpe
from tardigrid.llm.corpus import documents, resolve_vocabulary_path
from tardigrid.llm.exact_dedup import drop_exact_duplicates, remove_whitespace
from tardigrid.llm.language import filter_by_language
from tardigrid.llm.mixing import build_standard_mix
from tardigrid.llm.simhash import drop_near_duplicates
from tardigrid.llm.trigram_model import fit_trigram_model
from tardigrid.scratch import materialize, stored
from tardigrid.session import build_session
from tardigrid.sinks.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are unlikely to match any language in ``lang``.

    The model is trained on rows with a ``lang`` label and scores all rows. If no row is labelled,
    nothing is dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_trigram_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep one row: longest text, then lowest id."""
    return drop_exact_duplicates(docs, normalise=remove_whitespace, prefer=F.length)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per SimHash cluster linked at Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source approximates its target."""
    return build_standard_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add digests of the ids and decoded bytes."""
    return bpe.with_digests(
        bpe.round_trip(docs, resolve_vocabulary_path(bpe.RANK_FILE))
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """
    docs = documents(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(stored(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new table of token ids"
    )
    arguments = parser.parse_args()
    write_table(
        run(build_session("tardigrid corpus pipeline"), arguments.data),
        arguments.output,
    )


if __name__ == "__main__":
    main()
