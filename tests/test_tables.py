"""Tests that table writes are idempotent and recover from interrupted jobs."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from spindlecast import Period
from spindlecast.sources import files
from spindlecast.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
    temporary_tables,
)
from spindlecast.sources.tables import (
    DatePartitionedTable,
    PublishedTable,
    SnapshotTable,
    write_table,
)
from tests.conftest import configured
from tests.rows import day, collect_sorted_tuples, create_series_df, collect_values

THREE_DAYS = [("01-01", 1), ("01-02", 2), ("01-03", 3)]


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


@contextmanager
def stopping_after(renames: int, monkeypatch):
    """Make `files.move` fail after `renames` file renames and assert that the block raises InterruptedError."""
    original_move, moved_files = files.move, []

    def move_until_interrupted(spark, names, source, target):
        for name in names:
            if len(moved_files) == renames:
                raise InterruptedError
            original_move(spark, [name], source, target)
            moved_files.append(name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_until_interrupted)
        yield


def test_replace_clears_stale_partitions_only_within_period(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.write(create_series_df(spark, THREE_DAYS))
    first_partition_files = list_data_files(tmp_path / "dt=2018-01-01")
    replaced_df = table.replace(
        create_series_df(spark, [("01-02", 20), ("01-09", 90)]),
        Period.parse("2018-01-02..2018-01-03"),
    )
    assert collect_sorted_tuples(replaced_df, "x") == [(20,)]
    assert collect_sorted_tuples(table.read(), "x") == [(1,), (20,)]
    assert list_data_files(tmp_path / "dt=2018-01-01") == first_partition_files


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.write(create_series_df(spark, [*THREE_DAYS, ("01-03", 4)]))
    first_partition_files = list_data_files(tmp_path / "dt=2018-01-01")
    updates_df = create_series_df(
        spark, [("01-01", 0), ("01-02", 0), ("01-03", 30), ("01-03", 0), ("01-04", 50)]
    ).filter("x > 0")
    for _ in range(3):
        table.upsert(updates_df, ["row_id"])
        assert collect_values(table.read(), "x") == [1, 2, 30, 4, 50]
    assert list_data_files(tmp_path / "dt=2018-01-01") == first_partition_files


@pytest.mark.parametrize("renames", [0, 1])
def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch, renames
):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.write(create_series_df(spark, [("01-01", 1), ("01-01", 2)]))
    updates_df = create_series_df(spark, [("01-01", 10)])
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 1}), stopping_after(
        renames, monkeypatch
    ):
        table.upsert(updates_df, ["row_id"])
    assert table.read().count() == renames
    table.upsert(updates_df, ["row_id"])
    assert collect_values(table.read(), "x") == [10, 2]


def test_finish_merge_moves_staged_files_without_leaving_copies(
    spark, tmp_path, monkeypatch
):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.write(create_series_df(spark, THREE_DAYS))
    with stopping_after(0, monkeypatch):
        table.upsert(
            create_series_df(
                spark, [("01-01", 10), ("01-02", 20), ("01-03", 30), ("01-04", 40)]
            ),
            ["row_id"],
        )
    expected_files = {
        tmp_path / file.relative_to(tmp_path / "_merge")
        for file in list_data_files(tmp_path / "_merge")
    }
    table.finish_merge()
    assert len(expected_files) == 4 and expected_files <= list_data_files(tmp_path)
    assert not list_data_files(tmp_path / "_merge")
    assert collect_values(table.read(), "x") == [10, 20, 30, 40]


def test_finish_merge_ignores_leftover_empty_staging_partition(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.write(create_series_df(spark, THREE_DAYS))
    table.upsert(create_series_df(spark, [("01-01", 10)]), ["row_id"])
    (tmp_path / "_merge" / "dt=2018-01-02").mkdir()
    table.finish_merge()
    assert collect_values(table.read(), "x") == [10, 2, 3]


def test_failed_write_leaves_latest_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(1))
    table.write(table.read().selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="made to fail"):
        table.write(
            table.read().selectExpr("if(id = 1, raise_error('made to fail'), id) AS id")
        )
    assert collect_sorted_tuples(table.read()) == [(1,)]
    assert collect_sorted_tuples(
        table.write(table.read().selectExpr("id + 1 AS id"))
    ) == [(2,)]


def test_versioned_snapshot_writes_are_idempotent_and_sequential(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(spark.range(1), version=0, note="first")
    table.write(spark.range(2), version=1)
    assert table.write(spark.range(9), version=1).count() == 2
    assert table.latest(before=1).note == "first"
    with pytest.raises(ValueError, match="expects version 2"):
        table.write(spark.range(9), version=5)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    for row_count in (1, 2):
        assert (
            write_table(spark.range(row_count), str(tmp_path / "table")).count()
            == row_count
        )


@pytest.mark.parametrize("name", ["a_note.txt", "dt.txt", "z_note.txt"])
def test_unrelated_file_among_many_partitions_blocks_overwrite(spark, tmp_path, name):
    for offset in range(400):
        (tmp_path / f"dt={day('01-01') + timedelta(offset)}").mkdir()
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match=name):
        DatePartitionedTable(spark, str(tmp_path)).write(
            create_series_df(spark, THREE_DAYS)
        )


def test_published_table_is_plain_parquet_after_successful_and_failed_writes(
    spark, tmp_path
):
    table = PublishedTable(spark, str(tmp_path))
    table.write(spark.range(1))
    for expected in (1, 2, 3):
        published_df = table.write(table.read().selectExpr("id + 1 AS id"))
        assert (
            collect_sorted_tuples(spark.read.parquet(str(tmp_path)))
            == collect_sorted_tuples(published_df)
            == [(expected,)]
        )
    with pytest.raises(Exception, match="made to fail"):
        table.write(
            table.read().selectExpr("if(id = 3, raise_error('made to fail'), id) AS id")
        )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [(3,)]


@pytest.mark.parametrize("renames", [0, 1, 3])
def test_read_completes_interrupted_publish(spark, tmp_path, monkeypatch, renames):
    table = PublishedTable(spark, str(tmp_path))
    table.write(spark.range(0, 2, 1, 2))
    with stopping_after(renames, monkeypatch):
        table.write(spark.range(5, 7, 1, 2))
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(str(tmp_path)))
        == [(5,), (6,)]
    )


def test_temporary_tables_deletes_only_tables_materialized_in_context(spark):
    outer_df = materialize(spark.range(2))
    with temporary_tables():
        temp_df = materialize(spark.range(3))
        assert temp_df.count() == 3
    assert not any(files.exists(spark, file) for file in temp_df.inputFiles())
    assert outer_df.count() == 2


def test_scratch_root_uses_session_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(get_scratch_root(spark))

    def create_fake_cluster_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_scratch_root(create_fake_cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(create_fake_cluster_session(None))
