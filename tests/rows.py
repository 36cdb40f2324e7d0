"""Helpers for building and collecting small test DataFrames. Date strings are MM-DD in 2018."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spindlecast.sources.tables import create_small_df


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(f"2018-{value}") if isinstance(value, str) else value


def readings(
    spark: SparkSession, rows: Iterable[Sequence], value_schema: str = "x double"
) -> DataFrame:
    """Create model 1 readings from `(serial_number, day, *values)`, assigning `row_id` in input order."""
    indexed_rows = [
        (row_id, serial, 1, day(dt), *values)
        for row_id, (serial, dt, *values) in enumerate(rows)
    ]
    return create_small_df(
        spark,
        indexed_rows,
        f"row_id bigint, serial_number string, model int, dt date, {value_schema}",
    )


def create_series_df(
    spark: SparkSession, values: Iterable[tuple[str | date, float | None]]
) -> DataFrame:
    """Create a single-disk time series for metric `x` from `(day, value)` pairs."""
    return readings(spark, [("a", dt, value) for dt, value in values])


def faults(
    spark: SparkSession, records: Iterable[tuple[str | None, str | None, int | None]]
) -> DataFrame:
    """Create model 1 fault records from `(serial_number, day, tag)` tuples."""
    rows = [(serial, 1, day(dt), tag) for serial, dt, tag in records]
    return create_small_df(
        spark, rows, "serial_number string, model int, fault_time date, tag int"
    )


def collect_values(df: DataFrame, *expressions: str) -> list:
    """Collect expression results in `row_id` order: scalars for one expression, tuples for several."""
    rows = [
        row[1:]
        for row in sorted(
            df.selectExpr("row_id", *expressions).collect(), key=lambda row: row[0]
        )
    ]
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, independent of the query plan."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)
