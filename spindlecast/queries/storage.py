"""Queries that profile the archive's columns and write pruned, downcast or sorted copies of it."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators.profile import estimate_quantiles, profile_columns
from spindlecast.panel import DISKS
from spindlecast.plans import storage
from spindlecast.queries import sql
from spindlecast.smart import UNUSED_METRICS, get_metric_columns
from spindlecast.sources.fleet import LOGS, Fleet
from spindlecast.sources.scratch import create_scratch_folder
from spindlecast.sources.telemetry import cast_telemetry

PERCENTILES = (1, 25, 50, 75, 99)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness and value range of each metric in each monthly file."""
    archive_df = Fleet.tuned(spark, folder).table(LOGS)
    return profile_columns(
        archive_df, get_metric_columns(archive_df.columns), by=["source_file"]
    )


COLUMN_PROFILE_SQL = f"""
    SELECT source_file, column_name, count(*) AS n_rows, count(*) FILTER (isfinite(value)) AS n_values,
           count(*) FILTER (NOT isfinite(value)) AS n_non_finite, min(value) FILTER (isfinite(value)) AS min_value,
           max(value) FILTER (isfinite(value)) AS max_value, n_values = 0 AS is_empty
    FROM {sql.METRIC_VALUES} GROUP BY source_file, column_name"""


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five percentiles of each metric per disk model, with a rank error of at most 0.2%."""
    telemetry_df = cast_telemetry(Fleet.tuned(spark, folder).table(LOGS)).filter(
        "model IS NOT NULL"
    )
    quantiles_df = estimate_quantiles(
        telemetry_df,
        get_metric_columns(telemetry_df.columns),
        ["model"],
        PERCENTILES,
        out_of=100,
        rank_error=0.002,
    )
    return quantiles_df.withColumnRenamed("level", "pct")


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive without its empty and unused metrics, and describe the remaining columns."""
    pruned_df = storage.write_pruned_table(
        Fleet.tuned(spark, folder).table(LOGS), create_scratch_folder(spark, "pruned")
    )
    return storage.describe_columns(pruned_df)


DROP_EMPTY_COLUMNS_SQL = f"""
    WITH counts AS (
        UNPIVOT (
            SELECT count(COLUMNS(lambda name: name NOT LIKE 'smart%')),
                   count(CASE WHEN isfinite(COLUMNS('^smart_.*')) THEN 1 END)
            FROM smart_logs
        ) ON COLUMNS(*) INTO NAME column_name VALUE n_values),
    places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE smart_logs))
    SELECT column_name, (row_number() OVER (ORDER BY place))::INT AS column_no, n_values
    FROM counts JOIN places USING (column_name)
    WHERE column_name NOT LIKE 'smart%' OR n_values > 0 AND column_name NOT IN {UNUSED_METRICS}"""


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive with each metric downcast to the narrowest type that fits, and return the chosen types."""
    return storage.write_downcast_table(
        Fleet.tuned(spark, folder).table(LOGS), create_scratch_folder(spark, "narrowed")
    )


NARROW_TYPES_SQL = f"""
    SELECT column_name, min(value) AS min_value, max(value) AS max_value,
           CASE WHEN bool_and(value = floor(value) AND value > -128 AND value < 127) THEN 'tinyint'
                WHEN bool_and(value = floor(value) AND value > -32768 AND value < 32767) THEN 'smallint'
                WHEN bool_and(value = floor(value) AND value > -2147483648 AND value < 2147483647) THEN 'int'
                WHEN bool_and(value = floor(value) AND abs(value) < pow(2, 63)) THEN 'bigint'
                WHEN max(abs(value)) < 3.4028234663852886e38 THEN 'float'
                ELSE 'double' END AS stored_type
    FROM (SELECT column_name, CASE WHEN isfinite(value) THEN value END AS value FROM {sql.METRIC_VALUES})
    GROUP BY column_name"""


def export_sorted_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive's readings with all metrics, globally sorted by time, and return each row's sort position."""
    exported_df = storage.export_in_time_order(
        Fleet.tuned(spark, folder).logs(), create_scratch_folder(spark, "export")
    )
    return exported_df.select("sort_no", *DISKS.identity)


EXPORT_SORTED_BY_TIME_SQL = f"""
    SELECT row_number() OVER (ORDER BY dt, serial_number, model, row_id) AS sort_no, {sql.ID_COLUMNS} FROM {sql.LOGS}"""
