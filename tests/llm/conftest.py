"""Shared fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, make_document_table, read_rows


@pytest.fixture(scope="session", autouse=True)
def warm_arrow() -> None:
    """Trigger Arrow's lazy pandas import so it does not count against a Hypothesis deadline."""
    pa.array([b""], pa.binary())


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(data_root, tmp_path_factory) -> str:
    """Write the smallest document sample plus edge-case texts with no language or source."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = read_rows(
        data_root / "sf0.001", "documents", "doc_id", "text", "lang", "source"
    )
    rows += list(enumerate(EDGE_CASE_TEXTS, 1000))
    pq.write_table(make_document_table(rows), corpus_dir / "documents.parquet")
    return str(corpus_dir)
