"""A persistent per-vehicle state table whose upsert cost scales with the number of changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardigrid.folders import Folder, ManagedFolder
from tardigrid.functions.values import text_join_key
from tardigrid.operators.lookup import BROADCAST_ROWS
from tardigrid.sinks.tables import create_empty_df

_BASE, _CHANGES = "base", "changes"


def filter_by_vehicle_ids(
    df: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``id`` is in ``ids_df`` (null-safe), or exclude them with ``left_anti``.

    Runs a count on ``ids_df`` and, if it is small, broadcasts its hashed ids to avoid a shuffle.
    """
    keys = ids_df.select(text_join_key(F.col("id")).alias("_vehicle"))
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    else:
        keys = keys.distinct()
    return df.join(keys, text_join_key(F.col("id")) == F.col("_vehicle"), how)


class VehicleTable:
    """A merge-on-read table with one row per vehicle.

    ``base=N`` holds a full snapshot as of batch ``N``, and ``changes=N`` holds that batch's delta.
    Deltas are compacted into a new base once their total size exceeds the current base or their
    count reaches ``max_changes``. Replayed batches are ignored. Folders written by this instance
    are deleted once two newer bases exist; other folders are never deleted.
    """

    def __init__(self, folder: Folder, schema: str, max_changes: int = 30):
        self._folder = folder
        self._schema = schema
        self._max_changes = max_changes
        self._written: list[tuple[int, ManagedFolder]] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per vehicle, using only batch ids below ``before`` if given."""
        base_id, change_ids = self._layers(before)
        if base_id is None:
            return create_empty_df(self._folder.spark, self._schema)
        base_df = self._load(_BASE, [base_id]).drop("batch_id")
        if not change_ids:
            return base_df
        changes_df = self._load(_CHANGES, change_ids)
        aggs = [
            F.max_by(name, "batch_id").alias(name)
            for name in base_df.columns
            if name != "id"
        ]
        latest_df = changes_df.groupBy("id").agg(*aggs)
        return filter_by_vehicle_ids(base_df, changes_df, "left_anti").unionByName(
            latest_df
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by vehicle ``id``, which must be unique in ``df``."""
        base_id, change_ids = self._layers(batch_id)
        self._write(df, _BASE if base_id is None else _CHANGES, batch_id)
        if base_id is None:
            return
        changed_bytes = sum(
            self._layer(_CHANGES, batch).size() for batch in (*change_ids, batch_id)
        )
        if (
            len(change_ids) + 1 >= self._max_changes
            or changed_bytes > self._layer(_BASE, base_id).size()
        ):
            self._write(self.read(before=batch_id + 1), _BASE, batch_id)
            while self._written and self._written[0][0] < base_id:
                self._written.pop(0)[1].remove()

    def _layers(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the batch id of the latest base and the batch ids of subsequent deltas."""

        def list_batch_ids(kind: str) -> list[int]:
            batch_ids = map(int, self._folder.partitions(kind))
            return [batch for batch in batch_ids if before is None or batch < before]

        base_id = max(list_batch_ids(_BASE), default=None)
        return base_id, (
            []
            if base_id is None
            else [batch for batch in list_batch_ids(_CHANGES) if batch > base_id]
        )

    def _layer(self, kind: str, batch_id: int) -> Folder:
        return self._folder / f"{kind}={batch_id}"

    def _load(self, kind: str, batch_ids: list[int]) -> DataFrame:
        reader = self._folder.spark.read.schema(f"{self._schema}, batch_id bigint")
        return reader.parquet(*(self._layer(kind, batch).path for batch in batch_ids))

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        staging_dir = self._folder.new_child("_staged")
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        batch_df.write.mode("append").parquet(staging_dir.path)
        if published_dir := staging_dir.publish_as(self._layer(kind, batch_id)):
            self._written.append((batch_id, published_dir))
