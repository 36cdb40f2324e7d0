"""Combine and parse raw fault records for downstream jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spindlecast.functions.columns import add_columns
from spindlecast.functions.dates import parse_iso_date
from spindlecast.sources.telemetry import union_by_name


def union_fault_records(fault_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the fault tables by column name, recording each table's name in `source_table`.

    `fault_time` is parsed as a date, or null if invalid. No rows are dropped or deduplicated.
    """
    return union_by_name(
        add_columns(df, {"fault_time": parse_iso_date("string(fault_time)")}).select(
            lit(name).alias("source_table"), "*"
        )
        for name, df in fault_tables.items()
    )
