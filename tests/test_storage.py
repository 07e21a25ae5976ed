"""Tests that scratch storage and table writers never duplicate rows or delete others' data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tardigrid.folders import Folder
from tardigrid.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    stored,
)
from tardigrid.sinks import state
from tardigrid.sinks.tables import BatchLog, SnapshotTable, insert_missing, write_table
from tests.comparison import assert_rows_equal, collect_sorted_rows

DATED_SCHEMA = "key int, note string, event_date date"
FRIDAY = date(2025, 3, 7)
SATURDAY = date(2025, 3, 8)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_stored_table_is_deleted_on_context_exit(spark):
    with stored(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_existing_table_is_never_overwritten(spark, tmp_path):
    written_df = write_table(spark.range(2), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), str(tmp_path / "table"))
    assert collect_sorted_rows(written_df) == [(0,), (1,)]


def test_insert_missing_adds_only_new_keys(spark, tmp_path):
    existing = [(1, "held", FRIDAY), (2, "held", None)]
    incoming = [(1, "rival", FRIDAY), (2, "rival", None), (3, "new", SATURDAY)]
    for batch in (existing, incoming, incoming):
        result_df = insert_missing(
            spark.createDataFrame(batch, DATED_SCHEMA), str(tmp_path / "t"), ["key"]
        )
    assert_rows_equal(result_df, [*existing, incoming[2]])


@pytest.mark.parametrize("by_day", [False, True])
def test_batch_log_append_is_idempotent(spark, tmp_path, by_day):
    log = BatchLog(Folder(spark, tmp_path / "log"), DATED_SCHEMA, by_day)
    assert collect_sorted_rows(log.read()) == []
    first = [(1, "a", FRIDAY), (2, "b", None)]
    second = [(3, "c", FRIDAY)]
    for batch_id, batch in ((0, first), (1, second), (1, second), (2, [])):
        log.append(spark.createDataFrame(batch, DATED_SCHEMA), batch_id)
    assert_rows_equal(log.read(), first + second)
    assert_rows_equal(log.read_batch(1), second)


def test_snapshots_prune_only_their_own_old_versions(spark, tmp_path):
    folder = Folder(spark, tmp_path / "state")
    SnapshotTable(folder, "id bigint").write(spark.range(1), 0)
    table = SnapshotTable(folder, "id bigint", keep=2)
    for version in (1, 2, 3):
        table.write(spark.range(version, version + 1), version)
    table.write(spark.range(50), 3)
    assert table.versions() == [0, 2, 3]
    assert collect_sorted_rows(table.read()) == [(3,)]
    assert collect_sorted_rows(table.read(before=3)) == [(2,)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upserts_are_merged_on_read_until_compacted(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(state, "BROADCAST_ROWS", broadcast_rows)
    schema = "id string, stop int"
    expected = {str(i): 0 for i in range(3000)} | {None: 0}
    table = state.VehicleTable(Folder(spark, tmp_path), schema, max_changes=2)
    table.upsert(spark.createDataFrame(expected.items(), schema), 0)
    for batch_id, vehicle_id in (
        (1, None),
        (2, "7"),
        (2, "7"),
        (3, ""),
        (4, None),
        (5, "7"),
    ):
        table.upsert(spark.createDataFrame([(vehicle_id, batch_id)], schema), batch_id)
        expected[vehicle_id] = batch_id
        assert_rows_equal(table.read(), list(expected.items()))
    assert dict(collect_sorted_rows(table.read(before=5)))["7"] == 2
    expected_dirs = {
        "base=2",
        "changes=2",
        "changes=3",
        "changes=4",
        "base=4",
        "changes=5",
    }
    assert {path.name for path in tmp_path.iterdir()} == expected_dirs
