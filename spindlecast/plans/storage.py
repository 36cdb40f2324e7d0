"""Write the archive with pruned columns, downcast types, or the sort order required downstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spindlecast import settings
from spindlecast.functions.columns import add_columns, array_of, listed, quoted
from spindlecast.functions.metrics import finite
from spindlecast.operators.profile import narrowest_type, per_column
from spindlecast.operators.skew import lookup_join
from spindlecast.panel import DISKS
from spindlecast.smart import UNUSED_METRICS, is_metric, get_metric_columns
from spindlecast.sources.tables import create_small_df, write_table

# Spark pads part file numbers to five digits; above this limit, file name order no longer matches partition order.
_MAX_SORTED_FILES = 100_000


def write_pruned_table(
    telemetry: DataFrame, location: str, unused_metrics: Sequence[str] = UNUSED_METRICS
) -> DataFrame:
    """Drop `unused_metrics` and metrics with no finite values, write all rows, and return the stored table."""
    pruned_df = telemetry.drop(*unused_metrics)
    metrics = get_metric_columns(pruned_df.columns)
    counts = (
        pruned_df.selectExpr(*(f"count({finite(name)})" for name in metrics)).first()
        if metrics
        else ()
    )
    return write_table(
        pruned_df.drop(*(name for name, count in zip(metrics, counts) if count == 0)),
        location,
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position and non-null count. For metrics, only finite values are counted."""
    count_exprs = (
        f"struct({name!r} AS column_name, {position} AS column_no,"
        f" count({finite(name) if is_metric(name) else quoted(name)}) AS n_values)"
        for position, name in enumerate(df.columns, 1)
    )
    return df.selectExpr(f"{array_of(count_exprs)} AS columns").selectExpr(
        "inline(columns)"
    )


def write_downcast_table(telemetry: DataFrame, location: str) -> DataFrame:
    """Downcast each metric to the narrowest type that fits, write all rows, and return the ranges and chosen types.

    Non-finite values become null. Integer columns are read back and verified against the source by checksum.
    """
    metrics = get_metric_columns(telemetry.columns)
    cleaned_df = add_columns(telemetry, {name: finite(name) for name in metrics})
    aggregations = {
        "low": "min({x})",
        "high": "max({x})",
        "all_whole": "bool_and({x} = rint({x}))",
    }
    column_profiles = [
        (
            row.column_name,
            row.low,
            row.high,
            narrowest_type(row.low, row.high, row.all_whole),
        )
        for row in per_column(cleaned_df, metrics, aggregations).collect()
    ]
    types = {name: stored_type for name, _, _, stored_type in column_profiles}
    stored_df = write_table(
        add_columns(
            cleaned_df, {name: f"CAST({name} AS {types[name]})" for name in metrics}
        ),
        location,
    )

    int_columns = [name for name in metrics if types[name].endswith("int")]
    if int_columns and _compute_checksum(stored_df, int_columns) != _compute_checksum(
        cleaned_df, int_columns
    ):
        raise RuntimeError(
            f"the integer columns at {location} differ from the original"
        )
    schema = (
        "column_name string, min_value double, max_value double, stored_type string"
    )
    return create_small_df(telemetry.sparkSession, column_profiles, schema)


def _compute_checksum(df: DataFrame, columns: Sequence[str]) -> tuple:
    return tuple(
        df.selectExpr(
            "count(*)", f"sum(hash({listed(f'double({name})' for name in columns)}))"
        ).first()
    )


def export_in_time_order(df: DataFrame, location: str) -> DataFrame:
    """Write readings so that the files, read in name order, are globally sorted by day, disk and arrival order.

    Range partitioning uses the full sort key, so a skewed day or disk is spread across many files. Returns the stored
    rows with `sort_no`, a 1-based row number computed from the row's index in its file and the preceding files' counts.
    """
    spark = df.sparkSession
    sort_keys = [DISKS.day, *DISKS.keys, DISKS.position]
    n_files = min(settings.get_shuffle_partitions(spark), _MAX_SORTED_FILES)
    stored_df = write_table(
        df.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(*sort_keys),
        location,
    )
    indexed_df = stored_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )

    offsets, next_offset = [], 1
    for file_name, n_rows in sorted(indexed_df.groupBy("_file").count().collect()):
        offsets.append((file_name, next_offset))
        next_offset += n_rows
    joined_df = lookup_join(
        indexed_df,
        create_small_df(spark, offsets, "_file string, _start bigint"),
        ["_file"],
        "inner",
    )
    return joined_df.selectExpr("_start + _index AS sort_no", *df.columns)
