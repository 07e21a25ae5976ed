"""Intermediate tables, stored in the shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tardigrid.folders import Folder, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Small row groups let multiple tasks read a file written by a single task in parallel.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": str(8 * 2**20)}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tardigrid-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty shared folder, removed when the application or its ``with`` block exits."""
    folder = Folder(spark, _get_scratch_root(spark)).new_child(f"tardigrid-{label}")
    folder.remove_at_exit()
    return folder


def resolve_output_path(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path`` if given, otherwise an unused path in scratch space."""
    return output_path or f"{create_scratch_folder(spark, 'job').path}/output"


def _write_and_read_back(
    rows: DataFrame, folder: ManagedFolder, **options: str
) -> DataFrame:
    rows.write.mode("append").options(**SPLITTABLE_PARQUET_OPTIONS, **options).parquet(
        folder.path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back.

    This truncates the lineage and gives downstream plans accurate sizes and column pruning.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def stored(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. ``options`` go to the writer."""
    with create_scratch_folder(rows.sparkSession, "table") as folder:
        yield _write_and_read_back(rows, folder, **options)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across writes. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def iterate_until(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    should_stop: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``should_stop`` is true.

    Each iteration is materialized, and the previous iteration's files are then deleted.
    """
    df, previous_folder = initial_df, None
    while True:
        folder = create_scratch_folder(initial_df.sparkSession, "pass")
        df = _write_and_read_back(step(df), folder)
        if previous_folder:
            previous_folder.remove()
        if should_stop(df):
            return df
        previous_folder = folder
