"""A date-partitioned table that supports overwriting individual partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tardigrid.folders import Folder, ManagedFolder
from tardigrid.sinks.tables import DATE_PARTITION_COLUMN, create_empty_df


class DatePartitionedTable:
    """A table stored as ``event_date=.../version=N``. Reads use each partition's latest version.

    A partition is replaced with a single rename, so a crash leaves it entirely old or entirely new.
    The old version is then deleted if this instance wrote it. Superseded versions from earlier runs
    are no longer read, and :meth:`superseded` lists them for the storage owner to clean up.
    """

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._written: dict[str, ManagedFolder] = {}

    def read(self) -> DataFrame:
        spark = self._folder.spark
        days = self._folder.partitions(DATE_PARTITION_COLUMN)
        paths = [version.path for day in days for version in self._versions(day)[-1:]]
        if not paths:
            return create_empty_df(spark, self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._folder.path)
        return reader.parquet(*paths).select(*self._schema.names)

    def add_days(self, df: DataFrame) -> None:
        """Add the date partitions that do not exist yet. Null dates form their own partition."""
        with self._staged(df) as staging_folder:
            for day in staging_folder.partitions(DATE_PARTITION_COLUMN):
                if not self._versions(day):
                    self._publish(staging_folder, day)

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the given date partitions with ``df``, leaving all others unchanged."""
        with self._staged(df) as staging_folder:
            for day in days:
                self._publish(staging_folder, day.isoformat())

    def superseded(self) -> list[str]:
        """Return the paths of superseded partition versions that are still in storage."""
        days = self._folder.partitions(DATE_PARTITION_COLUMN)
        return [version.path for day in days for version in self._versions(day)[:-1]]

    def _staged(self, df: DataFrame) -> ManagedFolder:
        staging_folder = self._folder.new_child("_staged")
        df.select(*self._schema.names).write.mode("append").partitionBy(
            DATE_PARTITION_COLUMN
        ).parquet(staging_folder.path)
        return staging_folder

    def _numbers(self, day: str) -> list[int]:
        return sorted(
            map(
                int,
                (self._folder / f"{DATE_PARTITION_COLUMN}={day}").partitions("version"),
            )
        )

    def _versions(self, day: str) -> list[Folder]:
        return [
            self._folder / f"{DATE_PARTITION_COLUMN}={day}/version={version}"
            for version in self._numbers(day)
        ]

    def _publish(self, staging_folder: ManagedFolder, day: str) -> None:
        """Publish a staged partition as the next version, which is empty if no rows remain."""
        staged_partition = ManagedFolder(
            staging_folder.spark, f"{staging_folder.path}/{DATE_PARTITION_COLUMN}={day}"
        )
        staged_partition.create()
        next_version = max(self._numbers(day), default=-1) + 1
        previous_folder = self._written.pop(day, None)
        self._written[day] = staged_partition.publish_as(
            self._folder / f"{DATE_PARTITION_COLUMN}={day}/version={next_version}"
        )
        if previous_folder:
            previous_folder.remove()
