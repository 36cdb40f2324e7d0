"""Persistent Parquet tables, written so that a job can be interrupted at any point and safely rerun.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlecast.functions.columns import aggregate, listed, quoted
from spindlecast.operators.skew import lookup_join
from spindlecast.parallel import map_in_parallel
from spindlecast.period import Period
from spindlecast.sources import files
from spindlecast.sources.scratch import materialize

# Merge progress markers: all rows have been staged, and a partition's old rows have been deleted.
_STAGED, _EMPTIED = "_STAGED", "_EMPTIED"

_COMPRESSION = "zstd"

# Broadcast threshold for a partition's bitmap of replaced rows, which takes 16 bytes per 64-row block.
_MAX_BITMAP_BYTES = 32 * 2**20


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids Python workers in downstream query plans."""
    schema = _to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at `location` and read it back."""
    files.check_replaceable(df.sparkSession, location)
    df.write.parquet(location, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _add_row_positions(df: DataFrame) -> DataFrame:
    """Add each row's position in the Parquet files: a 64-row `_block` ID and a `_bit` mask within that block."""
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    paths = [row[0] for row in indexed_df.select("_file").distinct().collect()]
    file_ids_df = create_small_df(
        df.sparkSession, enumerate(paths), "_file_no bigint, _file string"
    )
    return indexed_df.join(broadcast(file_ids_df), "_file").selectExpr(
        *map(quoted, df.columns),
        "shiftleft(_file_no, 32) + _row DIV 64 AS _block",
        "shiftleft(1L, int(_row % 64)) AS _bit",
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by the date column `by`. Updates rewrite only the affected partitions.

    Rows are rebalanced by date before writing, so a small partition gets one file and a large one is split across as
    many tasks as needed. `regroup=False` skips this shuffle, which works well when each task holds only a few dates.
    """

    spark: SparkSession
    location: str
    by: str = "dt"
    regroup: bool = True

    def read(self, schema: str | StructType | None = None) -> DataFrame:
        """Read the table. Pass `schema` to allow reading a table that is empty or does not exist yet."""
        if schema is None:
            return self.spark.read.parquet(self.location)
        if not files.exists(self.spark, self.location):
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.location)
            .selectExpr(*_to_struct_type(schema).names)
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        files.check_replaceable(self.spark, self.location)
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.location, mode="overwrite"
        )

    def overwrite_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in `df`."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.location, mode="overwrite"
        )

    def replace(self, df: DataFrame, period: Period) -> DataFrame:
        """Overwrite all partitions in `period` with `df` and read them back. Other partitions are unchanged."""
        self.finish_merge()
        df = df.where(period.holds(self.by))
        folders = set(files.list_names(self.spark, self.location))
        days = (period.start + timedelta(offset) for offset in range(period.n_days))
        if existing_dates := {day for day in days if f"{self.by}={day}" in folders}:
            # Dynamic overwrite only replaces partitions that have new rows, so truncate the others individually.
            df = materialize(df)
            for day in existing_dates - set(self.dates_of(df)):
                df.drop(self.by).where("false").write.parquet(
                    self._folder(f"{self.by}={day}"), mode="overwrite"
                )
        self.overwrite_dates(df)
        return self.read(df.schema).where(period.holds(self.by))

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key does not already exist in the affected partitions. `df` is evaluated twice."""
        self.finish_merge()
        if files.exists(self.spark, self.location):
            existing_df = self._stored_on_dates_of(df)
            df = df.join(existing_df, list(key_cols), "left_anti").selectExpr(
                *df.columns
            )
        self._writer(df).parquet(self.location, mode="append")

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert `df` into its date partitions, matching on `key_cols`, with the same crash safety as `merge`.

        Only the keys of existing rows are shuffled. Retained rows are copied directly from the old files to new ones.
        """
        self.finish_merge()
        self._stage(df)
        self._stage_unreplaced(df, key_cols)
        self._publish_staged(df)

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the partitions in `df` by applying `merge_fn` to their existing rows. `df` is evaluated repeatedly.

        The full result is written once to a staging directory, then renamed into place partition by partition. If the
        job is interrupted during the renames, the next writer completes them, so no existing rows are lost.
        """
        self.finish_merge()
        merged_df = merge_fn(self._stored_on_dates_of(df))
        self._stage(merged_df)
        self._publish_staged(merged_df)

    def finish_merge(self) -> None:
        """Complete the last merge if it was interrupted. Call this before deriving changes from existing rows."""
        staged_names = files.list_names(self.spark, self._staging)
        if _STAGED in staged_names:
            schema = StructType.fromJson(
                json.loads(
                    files.read_text(self.spark, files.join(self._staging, _STAGED))
                )
            )
            empty_df = create_small_df(self.spark, [], schema)
            partitions = [
                name for name in staged_names if name.startswith(f"{self.by}=")
            ]
            map_in_parallel(
                self.spark,
                lambda partition: self._publish_date(partition, empty_df),
                partitions,
            )

    def dates_of(self, df: DataFrame) -> list[date]:
        """Return the distinct dates in `df`. Dates have low cardinality, so collecting them is safe."""
        return [row[0] for row in df.select(self.by).distinct().collect()]

    def is_one_of(self, dates: Sequence[date]) -> str:
        """Return a SQL predicate that matches `dates` and allows partition pruning."""
        literals = listed(f"DATE '{day}'" for day in dates)
        return f"{self.by} IN ({literals})" if dates else "false"

    def _stage(self, df: DataFrame) -> None:
        DatePartitionedTable(self.spark, self._staging, self.by, self.regroup).write(df)

    def _stage_unreplaced(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Stage the rows that `df` does not replace in its partitions. Each is written separately to avoid a sort."""
        folders = set(files.list_names(self.spark, self.location))
        if not (
            dates := [day for day in self.dates_of(df) if f"{self.by}={day}" in folders]
        ):
            return
        existing_df = _add_row_positions(
            self.read(df.schema).where(self.is_one_of(dates))
        )
        replaced_df = existing_df.join(
            df.select(*key_cols), list(key_cols), "left_semi"
        )
        bitmaps = materialize(
            aggregate(replaced_df, [self.by, "_block"], {"_replaced": "bit_or(_bit)"})
        )
        columns = [quoted(name) for name in df.columns if name != self.by]

        def stage_partition(day: date) -> None:
            day_df, bitmap = (
                table.where(self.is_one_of([day])).drop(self.by)
                for table in (existing_df, bitmaps)
            )
            joined_df = lookup_join(
                day_df,
                bitmap,
                ["_block"],
                spread_by="_bit",
                broadcast_bytes=_MAX_BITMAP_BYTES,
            )
            kept_df = joined_df.where("(coalesce(_replaced, 0) & _bit) = 0").selectExpr(
                *columns
            )
            if not kept_df.isEmpty():
                kept_df.write.parquet(
                    files.join(self._staging, f"{self.by}={day}"),
                    "append",
                    compression=_COMPRESSION,
                )

        map_in_parallel(self.spark, stage_partition, dates)

    def _publish_staged(self, df: DataFrame) -> None:
        files.write_text(
            self.spark,
            files.join(self._staging, _STAGED),
            df.drop(self.by).schema.json(),
        )
        self.finish_merge()

    def _publish_date(self, partition: str, empty_df: DataFrame) -> None:
        """Replace a partition's existing files with its staged files. Safe to retry after any interruption."""
        staging_path = files.join(self._staging, partition)
        target_path = self._folder(partition)
        pending_files = files.list_data_files(self.spark, staging_path)
        if pending_files and not files.exists(
            self.spark, files.join(staging_path, _EMPTIED)
        ):
            if not files.exists(self.spark, target_path):
                files.move(self.spark, [partition], self._staging, self.location)
                return
            empty_df.write.parquet(target_path, mode="overwrite")
            files.write_text(self.spark, files.join(staging_path, _EMPTIED), "")
        files.move(self.spark, pending_files, staging_path, target_path)

    @property
    def _staging(self) -> str:
        return self._folder("_merge")

    def _folder(self, name: str) -> str:
        return files.join(self.location, name)

    def _stored_on_dates_of(self, df: DataFrame) -> DataFrame:
        return self.read(df.schema).where(self.is_one_of(self.dates_of(df)))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = df.hint("rebalance", self.by) if self.regroup else df
        return output_df.write.option("compression", _COMPRESSION).partitionBy(self.by)


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a `SnapshotTable`. `note` holds optional metadata from the writer."""

    spark: SparkSession
    folder: str
    version: int
    schema: StructType
    note: str | None
    file_names: Sequence[str]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that is fully replaced on each write, often with data derived from its previous version.

    Versions alternate between two plain Parquet directories and are committed by writing a marker file. The latest
    version therefore stays readable until the next one is committed, and at most two versions are stored.
    """

    spark: SparkSession
    location: str

    def latest(self, before: int | None = None) -> Snapshot | None:
        """Return the latest committed snapshot, optionally limited to versions lower than `before`."""
        snapshots = [snapshot for slot in (0, 1) if (snapshot := self._in_slot(slot))]
        eligible = [
            snapshot
            for snapshot in snapshots
            if before is None or snapshot.version < before
        ]
        return max(eligible, key=lambda snapshot: snapshot.version, default=None)

    def read(self) -> DataFrame:
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"there is no complete table at {self.location}")
        return snapshot.read()

    def write(
        self, df: DataFrame, version: int | None = None, note: str | None = None
    ) -> DataFrame:
        """Write and return the next version. Streams pass their batch ID as `version` to make replays idempotent."""
        latest = self.latest()
        if latest and version == latest.version:
            return latest.read()
        next_version = latest.version + 1 if latest else 0
        if version not in (None, next_version):
            raise ValueError(
                f"{self.location} expects version {next_version}, not {version}"
            )
        folder = self.folder_of(next_version)
        written_df = write_table(df, folder)
        file_names = files.list_data_files(self.spark, folder)
        marker = {
            "version": next_version,
            "schema": written_df.schema.jsonValue(),
            "note": note,
            "files": file_names,
        }
        files.write_text(self.spark, files.join(folder, "_VERSION"), json.dumps(marker))
        return written_df

    def folder_of(self, version: int) -> str:
        return files.join(self.location, ("even", "odd")[version % 2])

    def _in_slot(self, slot: int) -> Snapshot | None:
        folder = self.folder_of(slot)
        if not files.exists(self.spark, files.join(folder, "_VERSION")):
            return None
        marker = json.loads(files.read_text(self.spark, files.join(folder, "_VERSION")))
        schema = StructType.fromJson(marker["schema"])
        return Snapshot(
            self.spark,
            folder,
            marker["version"],
            schema,
            marker["note"],
            marker.get("files", ()),
        )


@dataclass(frozen=True)
class PublishedTable:
    """A table that is fully replaced on each write and exposes its current version as plain Parquet at `location`.

    Each version is fully written under `_versions` before it replaces the previous one, which is kept there as a
    recovery copy. If a job fails while computing a version, the old table is unchanged. If it fails between renames,
    the next read or write completes them.
    """

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        if (latest := self._publish()) is None:
            raise FileNotFoundError(f"there is no complete table at {self.location}")
        return self.spark.read.schema(latest.schema).parquet(self.location)

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write, publish and return the next version. See `SnapshotTable.write`."""
        files.check_replaceable(self.spark, self.location)
        self._publish()
        self._versions.write(df, version)
        return self.read()

    @property
    def _versions(self) -> SnapshotTable:
        return SnapshotTable(self.spark, files.join(self.location, "_versions"))

    def _publish(self) -> Snapshot | None:
        if latest := self._versions.latest():
            stale_files = set(files.list_data_files(self.spark, self.location)) - set(
                latest.file_names
            )
            recovery_path = self._versions.folder_of(latest.version - 1)
            files.make_folder(self.spark, recovery_path)
            files.move(self.spark, stale_files, self.location, recovery_path)
            files.move(
                self.spark,
                files.list_data_files(self.spark, latest.folder),
                latest.folder,
                self.location,
            )
        return latest
