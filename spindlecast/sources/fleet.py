"""Locations and readers for a fleet's input tables."""

from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spindlecast.period import Period
from spindlecast.settings import tune_for_wide_tables
from spindlecast.sources import files
from spindlecast.sources.faults import union_fault_records
from spindlecast.sources.telemetry import readings

LOGS = "smart_logs"
TEST_LOGS = "smart_test_logs"
DAILY = "smart_daily"
CSV_LINES = "smart_csv_lines"
MONTHLY_LINES = "smart_monthly_lines"
FAULTS = "fault_tags"
EXTRA_FAULTS = "fault_tags_extra"
TABLES = (LOGS, TEST_LOGS, DAILY, CSV_LINES, MONTHLY_LINES, FAULTS, EXTRA_FAULTS)


class Fleet:
    """The input tables of one fleet. Each is read from `<folder>/<name>.parquet` unless overridden in `locations`.

    The telemetry methods return readings (see `sources.telemetry`) with the requested metrics, or all by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ):
        if unknown := set(locations or {}) - set(TABLES):
            raise ValueError(
                f"unknown tables {sorted(unknown)}; choose from {', '.join(TABLES)}"
            )
        self.spark = spark
        self._locations = {
            name: files.join(folder, f"{name}.parquet") for name in TABLES
        } | dict(locations or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def tuned(cls, spark: SparkSession, folder: str) -> Self:
        """Create a `Fleet` and apply `tune_for_wide_tables`, which affects all later queries in the session."""
        tune_for_wide_tables(spark)
        return cls(spark, folder)

    def location(self, name: str) -> str:
        return self._locations[name]

    def table(self, name: str) -> DataFrame:
        """Return the raw table. Its files are listed once, so every step of a job reads the same files."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.location(name))
        return self._opened[name]

    def logs(
        self, metrics: Sequence[str] | None = None, period: Period | None = None
    ) -> DataFrame:
        """Return readings from the monthly log archive."""
        return readings(self.table(LOGS), metrics, period)

    def test_logs(
        self,
        metrics: Sequence[str] | None = None,
        period: Period | None = None,
        test_set: str | None = None,
    ) -> DataFrame:
        """Return readings for the disks to be scored, optionally filtered to one `test_set`."""
        df = self.table(TEST_LOGS)
        return readings(
            df if test_set is None else df.filter(col("test_set") == test_set),
            metrics,
            period,
        )

    def daily(
        self, metrics: Sequence[str] | None = None, period: Period | None = None
    ) -> DataFrame:
        """Return readings from the daily feed. `file_day` is each row's delivery date."""
        return readings(self.table(DAILY), metrics, period)

    def faults(self, tables: Sequence[str] = (FAULTS, EXTRA_FAULTS)) -> DataFrame:
        return union_fault_records({name: self.table(name) for name in tables})
