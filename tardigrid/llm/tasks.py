"""Apply Python functions to a DataFrame's Arrow batches, in slices of about one megabyte."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tardigrid.llm.arrays import slice_by_budget
from tardigrid.scratch import create_scratch_folder

# Text processing uses many times the input size in memory, so batches are sliced to this size.
SLICE_BYTES = 2**20

# Maps column names to equal-length lists, NumPy arrays or Arrow arrays.
Columns = Mapping[str, Sequence]

_PACKAGE = "tardigrid"
_SHIP_PACKAGE_LOCK = threading.Lock()
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition, passed as an iterator of non-empty batch slices.

    Schema columns missing from its output are filled with nulls.
    """
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(_slice_batches(batches)):
            num_rows = len(next(iter(columns.values())))
            missing_fields = (
                field for field in arrow_schema if field.name not in columns
            )
            nulls = {
                field.name: pa.nulls(num_rows, field.type) for field in missing_fields
            }
            yield pa.RecordBatch.from_pydict({**columns, **nulls}, arrow_schema)
        # Python workers are reused, so release unused memory between tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def derive_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    batch_fn: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns ``batch_fn`` computes from their Arrow arrays."""
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in input_cols]
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            computed = batch_fn(*(batch[name] for name in input_cols))
            yield {name: batch[name] for name in passthrough_schema.names} | computed

    return map_partitions(
        df,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by the integer column ``key`` so that no group is split across tables.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    buffer, last_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and keys[-1] != last_key):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
        last_key = keys[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (batch[part] for part in slice_by_budget(row_bytes, SLICE_BYTES))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    archive_name = f"{_PACKAGE}.zip"
    with _SHIP_PACKAGE_LOCK:
        if any(path.endswith(f"/{archive_name}") for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            stack = [(_PACKAGE, files(_PACKAGE))]
            while stack:
                path, entry = stack.pop()
                if entry.is_dir():
                    stack += [
                        (f"{path}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif not path.endswith(".pyc"):
                    archive.writestr(path, entry.read_bytes())
        sc.addPyFile(
            create_scratch_folder(spark, "code").write_file(
                archive_name, buffer.getvalue()
            )
        )
