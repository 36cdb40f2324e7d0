"""A landing directory that receives telemetry one day at a time.

Each day's rows are stored in any number of Parquet files under `rows/file_day=<day>`. Once all are written, the
producer announces the day with a marker file `announced/<day>` containing the date. Streams that need complete days
read the markers; other streams can read the data files directly.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spindlecast.functions.columns import listed
from spindlecast.smart import FEED_METRICS
from spindlecast.sources import files
from spindlecast.sources.tables import DatePartitionedTable, create_small_df

_KEY_FIELDS = "row_id bigint, file_day date, serial_number string, manufacturer string, model int, dt string"
FEED_SCHEMA = listed([_KEY_FIELDS, *(f"{name} double" for name in FEED_METRICS)])


@dataclass(frozen=True)
class DailyFeed:
    """The daily telemetry feed at `location`. `schema` is the row schema and must include `file_day`."""

    spark: SparkSession
    location: str
    schema: StructType

    @property
    def _rows(self) -> str:
        return files.join(self.location, "rows")

    @property
    def _announced(self) -> str:
        return files.join(self.location, "announced")

    def announced_days(self) -> list[date]:
        names = files.list_names(self.spark, self._announced)
        return [
            date.fromisoformat(name)
            for name in names
            if not name.startswith((".", "_"))
        ]

    def deliver(self, telemetry: DataFrame) -> None:
        """Write rows to the feed partitioned by `file_day`, then write each day's marker in date order.

        Days that are already announced are skipped, so each day is delivered once and retries are safe.
        """
        for folder in (self._rows, self._announced):
            files.make_folder(self.spark, folder)
        table = DatePartitionedTable(self.spark, self._rows, "file_day")
        new_days = sorted(set(table.dates_of(telemetry)) - set(self.announced_days()))
        table.overwrite_dates(telemetry.filter(table.is_one_of(new_days)))
        for day in new_days:
            # The file source orders files by modification time, so each marker needs a distinct timestamp.
            time.sleep(0.002)
            files.write_text(
                self.spark,
                files.join(self._announced, str(day)),
                str(day),
                time.time_ns() // 1_000_000,
            )

    def stream_rows(self, files_per_batch: int) -> DataFrame:
        """Stream the feed's rows, reading at most `files_per_batch` files per micro-batch."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self._rows)

    def stream_days(self, days_per_batch: int) -> DataFrame:
        """Stream the announced days as a single `file_day` column."""
        markers_df = self.spark.readStream.option(
            "maxFilesPerTrigger", days_per_batch
        ).text(self._announced)
        return markers_df.selectExpr("date(value) AS file_day")

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the rows delivered on `days` without listing other partitions. An announced day may have no rows."""
        partition_paths = (files.join(self._rows, f"file_day={day}") for day in days)
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_small_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self._rows)
            .parquet(*existing_paths)
        )
