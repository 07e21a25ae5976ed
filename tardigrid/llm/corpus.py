"""Corpus table readers and the conventions all operators follow when reading documents.

Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Operators read only the
columns they reference, so other columns may have any name. IDs may be null or duplicated, so
results are joined back to their rows on the composite key (``doc_id``, ``text_hash``).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Word delimiters: space and the ASCII control characters from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null IDs."""
    return F.xxhash64(sanitize_text()).alias("text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns."""
    return docs.select(doc_id(), sanitize_text().alias("text"), *extra_cols)


def is_held_out() -> Column:
    """Flag the third of IDs held out from model training. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def drop_documents(
    docs: DataFrame, to_drop: DataFrame, and_repeats: bool = False
) -> DataFrame:
    """Remove rows of ``docs`` that match ``to_drop`` on ID and text hash, preserving all columns.

    If ``and_repeats`` is set, also deduplicate the remaining rows by ID and text.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), F.struct(doc_id(), text_hash()).alias("key")
    )
    drop_keys = to_drop.select(F.struct("doc_id", "text_hash").alias("key"))
    if not and_repeats:
        return keyed.join(drop_keys, "key", "left_anti").select("row.*")
    # Filter and deduplicate in one shuffle: keep the first row per key, with drop keys (null row)
    # sorting first. Spark also applies this per-key limit before the shuffle.
    key_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    combined = keyed.unionByName(drop_keys, allowMissingColumns=True)
    first_rows = combined.withColumn("place", F.row_number().over(key_window)).filter(
        "place = 1"
    )
    return first_rows.filter(F.isnotnull("row")).select("row.*")
