"""Helpers for building small test corpora. All texts, including malformed ones, are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "row key place text_hash kept keep_id fingerprint component_id size draw copies target rank "
    "score ids language confidence host blob findings shard term _hash _salt _content source_key"
).split()

_SYLLABLES = {
    "en": "the and ing tion wh th sh ould ight of".split(),
    "de": "sch ein ung keit ich ü ß der pf zw".split(),
    "fr": "eau oi é è que les ç aux ier ou".split(),
}


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words that resemble the given language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "it's  we'll 'sic' 12,345.6\r\n\r\n  end ",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ привет, 世界。 🙂👍🏽 é",
    "no break line　wide\x85next\x1cfile\x00nul﻿",
    "before <|endoftext|> after",
    "a" * 5_000,
    generate_text(0, 60_000),
)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with nulls, extreme IDs, duplicates and an ID shared by two texts."""
    rows = [(3 * index - 9, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (100, generate_text(3, 80)),
        (100, generate_text(4, 80)),
    ]
    return [
        *rows,
        *[(200, generate_text(5, 60))] * 3,
        (2**63 - 1, generate_text(6, 9)),
        (-(2**63), generate_text(7, 9)),
    ]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to test name collisions."""
    docs = spark.createDataFrame(make_document_table(rows)).repartition(3, "doc_id")
    extra_columns = [
        F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "dotted.name")
    ]
    return docs.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("a_map")
    )


def read_rows(data_dir: Path | str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
