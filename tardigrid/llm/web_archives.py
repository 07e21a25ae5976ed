"""Convert a legacy crawl from ARC to WARC with payload deduplication, and read the result.

The first pass indexes the responses by payload digest. That narrow index determines which of them
become revisit records, and the second pass rewrites each file using its list of revisits. Payloads
are never shuffled, and a task holds one record in memory at a time. Neither format is splittable
without an index, so the unit of work is a file.
"""

import gzip
import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tardigrid.llm.arc import read_arc
from tardigrid.llm.files import create_output_folder, list_files, open_file, publish
from tardigrid.llm.tasks import SLICE_BYTES, Columns, map_partitions
from tardigrid.llm.warc import WarcRecord, from_arc, read_warc
from tardigrid.operators.lookup import salted_join
from tardigrid.scratch import materialize
from tardigrid.session import get_shuffle_partitions

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000

_GZIP_LEVEL = 4
_ROW_BATCH_SIZE = 4096


def convert_archives(
    arc_files: DataFrame,
    folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ``path`` in ``arc_files`` to WARC in a new folder, and list the output files.

    Supports ARC versions 1 and 2, uncompressed or ``.gz``. Each WARC record is a gzip member.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated across all
    files: the first remains a response and the others become revisit records that reference it.
    They are ordered by ``precedence``, an expression over ``url``, ``date`` and ``http_head`` that
    defaults to the date, and then by path and position.

    Null and duplicate paths are ignored, empty files are not listed, and empty input produces no
    files. Duplicate records are all converted. See :func:`~tardigrid.llm.arc.read_arc` for how
    corrupt records are handled.
    """
    spark = arc_files.sparkSession
    output_uri = create_output_folder(spark, folder).uri
    num_partitions = get_shuffle_partitions(spark)
    paths = materialize(arc_files.select("path").dropna().distinct())
    responses = materialize(
        _index_large_responses(
            paths.repartition(num_partitions, "path"), min_revisit_bytes
        )
    )
    revisits = _find_revisits(
        responses, F.col("date") if precedence is None else precedence
    )

    def convert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_rows = (row for batch in batches for row in batch.to_pylist())
        for path, rows in groupby(partition_rows, itemgetter("path")):
            _write_warc_file(path, (row for row in rows if row["original"]), output_uri)
            yield {"path": [path]}

    work_items = paths.unionByName(revisits, allowMissingColumns=True).repartition(
        num_partitions, "path"
    )
    map_partitions(
        work_items.sortWithinPartitions("path", "position"),
        convert_partition,
        "path string",
    ).count()
    return list_files(spark, folder, "*.warc.gz")


def _read_arc_as_warc(path: str) -> Iterator[WarcRecord]:
    with open_file(path) as stream:
        try:
            yield from from_arc(read_arc(stream), path)
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot convert {path}: {error}") from error


def _index_large_responses(paths: DataFrame, min_bytes: int) -> DataFrame:
    """Index large responses by payload hash. Use SHA-256, as SHA-1 is not collision-resistant."""

    def index_file(path: str) -> Iterator[tuple]:
        for position, record in enumerate(_read_arc_as_warc(path)):
            fields = record.fields
            if fields["WARC-Type"] == "response" and len(record.payload) >= min_bytes:
                identifiers = (
                    fields["WARC-Record-ID"],
                    fields["WARC-Target-URI"],
                    fields["WARC-Date"],
                )
                payload_hash = hashlib.sha256(record.payload).digest()
                yield path, position, *identifiers, record.http_head.decode(
                    "latin-1"
                ), payload_hash

    schema = (
        "path string, position bigint, record_id string, url string, date string, "
        "http_head string, content binary"
    )
    return _flat_map_files(paths, index_file, schema)


def _find_revisits(responses: DataFrame, precedence: Column) -> DataFrame:
    """Return each revisit's ``path`` and ``position``, with the identifiers of its ``original``."""
    identifiers = F.struct("record_id", "url", "date").alias("names")
    first_response = F.min(
        F.struct(precedence.alias("precedence"), "path", "position", identifiers)
    )
    originals = (
        responses.groupBy("content")
        .agg(first_response["names"].alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    locations = responses.select("content", "path", "position", "record_id")
    return (
        salted_join(locations, originals, ["content"])
        .filter(F.col("record_id") != F.col("original.record_id"))
        .select("path", "position", "original")
    )


def _write_warc_file(path: str, revisits: Iterator[dict], folder: str) -> None:
    """Write one ARC file as WARC. A path hash prefix avoids name collisions across folders."""
    stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    filename = f"{hashlib.sha256(path.encode()).hexdigest()[:16]}-{stem[:50]}.warc.gz"
    next_revisit = next(revisits, None)
    with publish(f"{folder}/{filename}") as stream:
        for position, record in enumerate(_read_arc_as_warc(path)):
            if next_revisit and next_revisit["position"] == position:
                record, next_revisit = record.as_revisit(
                    **next_revisit["original"]
                ), next(revisits, None)
            stream.write(gzip.compress(record.to_bytes(), _GZIP_LEVEL, mtime=0))


def read_archives(warc_files: DataFrame) -> DataFrame:
    """Read the main header fields, ``http_head`` and ``payload`` of all records in each ``path``.

    A revisit has an empty payload; ``refers_to`` is the ``record_id`` of the original response.
    """
    column_to_field = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
        "date": "WARC-Date",
        "payload_digest": "WARC-Payload-Digest",
        "refers_to": "WARC-Refers-To",
    }

    def read_rows(path: str) -> Iterator[tuple]:
        with open_file(path) as stream:
            for record in read_warc(stream):
                fields = map(record.fields.get, column_to_field.values())
                yield path, *fields, record.http_head.decode("latin-1"), record.payload

    string_columns = ", ".join(
        f"{name} string" for name in ("path", *column_to_field, "http_head")
    )
    return _flat_map_files(
        warc_files.select("path").dropna(),
        read_rows,
        f"{string_columns}, payload binary",
    )


def _flat_map_files(
    paths: DataFrame, read_rows: Callable[[str], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``read_rows`` over the files. Each row's size is estimated from its last value."""
    column_names = StructType.fromDDL(schema).names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in read_rows(path):
                rows.append(row)
                buffered_bytes += len(row[-1])
                if buffered_bytes >= SLICE_BYTES or len(rows) >= _ROW_BATCH_SIZE:
                    yield dict(zip(column_names, zip(*rows)))
                    rows, buffered_bytes = [], 0
        if rows:
            yield dict(zip(column_names, zip(*rows)))

    return map_partitions(paths, read_partition, schema)
