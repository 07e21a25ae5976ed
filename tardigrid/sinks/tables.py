"""Plain Parquet tables with idempotent writes.

These writers never overwrite data. Micro-batches are staged in a hidden folder and renamed into
place, so the file system must support atomic rename, as it must for Spark's streaming checkpoints.
"""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tardigrid.folders import Folder, ManagedFolder
from tardigrid.scratch import stored

DATE_PARTITION_COLUMN = "event_date"


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def insert_missing(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not yet in the table, and read the table back.

    Reruns are idempotent, and a retry after a crash inserts only the missing rows. If ``df`` has an
    ``event_date``, the table is partitioned by it and only matching partitions are checked.
    """
    spark = df.sparkSession
    partition_cols = (
        [DATE_PARTITION_COLUMN] if DATE_PARTITION_COLUMN in df.columns else []
    )

    def read() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def append(new_df: DataFrame) -> None:
        new_df.write.mode("append").partitionBy(*partition_cols).parquet(path)

    if not Folder(spark, path).exists():
        append(df)
        return read()
    with stored(df) as incoming_df:
        existing_df = (
            _prune_to_matching_dates(read(), incoming_df) if partition_cols else read()
        )
        append(
            incoming_df.join(existing_df, list(keys), "left_anti").select(*df.columns)
        )
    return read()


def _prune_to_matching_dates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    # Epoch-millisecond timestamps have at most 13 digits, which bounds this set to 115,741 dates.
    dates = incoming_df.agg(F.collect_set(DATE_PARTITION_COLUMN)).scalar()
    return existing_df.filter(
        F.col(DATE_PARTITION_COLUMN).isNull()
        | F.array_contains(dates, F.col(DATE_PARTITION_COLUMN))
    )


def _write_staging(
    df: DataFrame, table_dir: Folder, partition_cols: Sequence[str] = ()
) -> ManagedFolder:
    staging_dir = table_dir.new_child("_staged")
    df.write.mode("append").partitionBy(*partition_cols).parquet(staging_dir.path)
    return staging_dir


class BatchLog:
    """An append-only table with one partition per micro-batch. Replayed batches are ignored.

    With ``by_day`` the layout is ``event_date=.../batch_id=...``, otherwise ``batch_id=...``.
    """

    def __init__(self, folder: Folder, schema: str | StructType, by_day: bool = False):
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._by_day = by_day

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition_cols = [DATE_PARTITION_COLUMN] if self._by_day else []
        with _write_staging(
            df.select(*self._schema.names), self._folder, partition_cols
        ) as staging_dir:
            self.adopt(staging_dir, batch_id)

    def adopt(self, staging_dir: Folder, batch_id: int) -> None:
        """Move a staged batch into the log. With ``by_day``, it must be partitioned by date."""
        batch_dir = f"batch_id={batch_id}"
        if self._by_day:
            for date in staging_dir.partitions(DATE_PARTITION_COLUMN):
                (staging_dir / f"{DATE_PARTITION_COLUMN}={date}").move_to(
                    self._folder / f"{DATE_PARTITION_COLUMN}={date}/{batch_dir}"
                )
        else:
            staging_dir.move_to(self._folder / batch_dir)

    def batch_ids(self) -> list[int]:
        """Return the sorted batch ids. Only applies to logs that are not partitioned by date."""
        return sorted(int(batch_id) for batch_id in self._folder.partitions("batch_id"))

    def read_batches(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` column."""
        schema = StructType(list(self._schema)).add("batch_id", "long")
        if not self._folder.exists():
            return create_empty_df(self._folder.spark, schema)
        df = self._folder.spark.read.schema(schema).parquet(self._folder.path)
        return df.select(*schema.names)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch without listing the files of other batches."""
        spark = self._folder.spark
        batch_dir = f"batch_id={batch_id}"
        date_prefixes = (
            [
                f"{DATE_PARTITION_COLUMN}={date}/"
                for date in self._folder.partitions(DATE_PARTITION_COLUMN)
            ]
            if self._by_day
            else [""]
        )
        paths = [
            partition.path
            for prefix in date_prefixes
            if (partition := self._folder / (prefix + batch_dir)).exists()
        ]
        if not paths:
            return create_empty_df(spark, self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._folder.path)
        return reader.parquet(*paths).select(*self._schema.names)

    def read(self) -> DataFrame:
        return self.read_batches().drop("batch_id")

    def read_latest(self, *keys: str) -> DataFrame:
        """Return the row with the highest ``batch_id`` for each key."""
        value_cols = [name for name in self._schema.names if name not in keys]
        aggs = [F.max_by(name, "batch_id").alias(name) for name in value_cols]
        return self.read_batches().groupBy(*keys).agg(*aggs)


class SnapshotTable:
    """A versioned table that stores each full snapshot in a ``version=N`` folder.

    Readers always see a complete version, and writes to an existing version are ignored. Retains
    the last ``keep`` versions written by this instance; other versions are never deleted.
    """

    def __init__(self, folder: Folder, schema: str | StructType, keep: int = 10):
        if keep < 2:
            raise ValueError(
                "a repeated batch needs the version before it: keep at least 2"
            )
        self._folder = folder
        self._schema = schema
        self._keep = keep
        self._written: deque[ManagedFolder] = deque()

    def versions(self) -> list[int]:
        return sorted(int(version) for version in self._folder.partitions("version"))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, below ``before`` if given. Returns no rows if there is none."""
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        if not versions:
            return create_empty_df(self._folder.spark, self._schema)
        path = f"{self._folder.path}/version={versions[-1]}"
        return self._folder.spark.read.schema(self._schema).parquet(path)

    def write(self, df: DataFrame, version: int) -> None:
        published_dir = _write_staging(df, self._folder).publish_as(
            self._folder / f"version={version}"
        )
        if published_dir:
            self._written.append(published_dir)
        if len(self._written) > self._keep:
            self._written.popleft().remove()
