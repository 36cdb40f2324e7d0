"""Convert raw telemetry to readings: rows with a disk key, a valid date, and finite or null metrics."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegralType

from spindlecast.functions.columns import quoted
from spindlecast.functions.dates import parse_int_date, parse_date_string, date_to_int
from spindlecast.functions.metrics import finite
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.smart import is_metric, get_metric_columns

HAS_DISK_AND_DAY = " AND ".join(f"{name} IS NOT NULL" for name in DISKS.entity_day)


def parse_date_sql(telemetry: DataFrame) -> str:
    """Return a SQL expression for `dt` as a date, whether its source type is integer, string or date."""
    dt_type = telemetry.schema["dt"].dataType
    if isinstance(dt_type, DateType):
        return "dt"
    return (
        parse_int_date("dt")
        if isinstance(dt_type, IntegralType)
        else parse_date_string("dt")
    )


def cast_telemetry(
    telemetry: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Cast `dt` to date and `metrics` to double. Invalid dates and non-finite values become null; no rows are dropped.

    Metric columns not in `metrics` are dropped. If `metrics` is None, all are kept.
    """
    columns = telemetry.columns
    metrics = get_metric_columns(columns) if metrics is None else metrics
    if missing_cols := [name for name in metrics if name not in columns]:
        raise ValueError(f"the telemetry has no column for {', '.join(missing_cols)}")
    date_expr = f"{parse_date_sql(telemetry)} AS dt"
    return telemetry.selectExpr(
        *(
            date_expr if name == "dt" else quoted(name)
            for name in columns
            if not is_metric(name)
        ),
        *(f"{finite(f'double({name})')} AS {name}" for name in metrics),
    )


def readings(
    telemetry: DataFrame,
    metrics: Sequence[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Apply `cast_telemetry` and keep rows with a disk key and valid date, in `period` if set. Does not deduplicate."""
    if period is not None:
        telemetry = telemetry.filter(_build_pushdown_predicate(telemetry, period))
    return cast_telemetry(telemetry, metrics).filter(HAS_DISK_AND_DAY)


def _build_pushdown_predicate(telemetry: DataFrame, period: Period) -> str:
    """Build a `period` filter on the raw `dt`, since a filter on the parsed date cannot be pushed down to Parquet."""
    dt_type = telemetry.schema["dt"].dataType
    start = date_to_int(period.start)
    end = date_to_int(period.end)
    if isinstance(dt_type, DateType):
        return period.holds()
    if isinstance(dt_type, IntegralType):
        return f"dt BETWEEN {start} AND {end}"
    compact_sql = f"dt BETWEEN '{start:08}' AND '{end:08}'"
    iso_sql = f"dt BETWEEN '{period.start}' AND '{period.end}'"
    return (
        f"({compact_sql} OR {iso_sql}) AND if(length(dt) = 8, {compact_sql}, {iso_sql})"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
