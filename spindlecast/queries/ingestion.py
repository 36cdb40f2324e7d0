"""Ingest telemetry and fault batches into typed tables and validate their contents."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.columns import array_of
from spindlecast.models.ensemble import FOREST
from spindlecast.period import Period
from spindlecast.plans import imports, ingest
from spindlecast.queries import sql
from spindlecast.smart import (
    FOREST_TRAINING,
    FOREST_VALIDATION,
    RARE_ARCHIVE_METRICS,
    RARE_METRICS,
    COMMON_METRICS,
)
from spindlecast.sources import files
from spindlecast.sources.csv_files import write_csv
from spindlecast.sources.csv_lines import KEY_COLUMNS
from spindlecast.sources.fleet import (
    CSV_LINES,
    DAILY,
    EXTRA_FAULTS,
    FAULTS,
    LOGS,
    MONTHLY_LINES,
    TEST_LOGS,
    Fleet,
)
from spindlecast.sources.model_store import load_feature_lists
from spindlecast.sources.scratch import create_scratch_folder

MONTHLY_FILE = "smart_%Y%m.csv"
MONTHLY_SITE_FILE = "smart_%Y%m_site[0-9][0-9][0-9].csv"
ARCHIVED_MONTHS = Period.parse("2017-07..2018-07")

_SOURCE_KEY_COLUMNS = ("serial_number", "manufacturer", "model", "dt")


def ingest_telemetry_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw CSV lines into a typed table, quarantine malformed lines, and return the table."""
    output_path = create_scratch_folder(spark, "ingest")
    telemetry_df = ingest.load_lines(
        Fleet.tuned(spark, folder).table(CSV_LINES),
        files.join(output_path, "telemetry"),
        files.join(output_path, "quarantine"),
    )
    return telemetry_df.selectExpr(
        "line_id", "file_name", *_SOURCE_KEY_COLUMNS, *COMMON_METRICS
    )


INGEST_TELEMETRY_CSV_SQL = f"""
    SELECT line_id, file_name, serial_number, manufacturer, model, dt,
           {sql.for_each_metric(sql.METRIC_FIELD + " AS {x}", COMMON_METRICS)}
    FROM {sql.VALIDATED_LINES} WHERE verdict = 'ok'"""


def csv_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each input file's lines by validation result, without loading them into a table."""
    return ingest.audit_lines(Fleet.tuned(spark, folder).table(CSV_LINES))


CSV_DELIVERY_AUDIT_SQL = f"""
    SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no
    FROM {sql.VALIDATED_LINES} GROUP BY ALL"""


def scan_projected(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the saved forest's metrics from the raw CSV lines, as one array in feature list order."""
    metrics = load_feature_lists(spark, folder, FOREST).raw
    scan = ingest.scan_metrics(
        Fleet.tuned(spark, folder).table(CSV_LINES),
        metrics,
        create_scratch_folder(spark, "refused"),
    )
    return scan.rows.selectExpr(
        "line_id", *KEY_COLUMNS, f"{array_of(metrics)} AS metrics"
    )


SCAN_PROJECTED_SQL = (
    f"SELECT line_id, {sql.DISK_KEY}, dt, metrics FROM {sql.PROJECTED_LINES}"
)


def import_monthly_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Import the raw monthly site files into the archive and return it with the rare metrics in one array column."""
    lines_df = Fleet.tuned(spark, folder).table(MONTHLY_LINES)
    output_path = create_scratch_folder(spark, "archive")
    import_result = imports.import_monthly_lines(
        lines_df,
        MONTHLY_SITE_FILE,
        ARCHIVED_MONTHS,
        files.join(output_path, LOGS),
        files.join(output_path, "quarantine"),
    )
    rare_metrics_expr = f"{array_of(RARE_ARCHIVE_METRICS)} AS other_metrics"
    return import_result.archive.selectExpr(
        "row_id",
        "source_file",
        *_SOURCE_KEY_COLUMNS,
        *COMMON_METRICS,
        rare_metrics_expr,
    )


IMPORT_MONTHLY_LOGS_SQL = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no, line_id) AS row_id, file_name AS source_file,
           serial_number, manufacturer, model::INT AS model, dt::INT AS dt,
           {sql.for_each_metric(sql.METRIC_FIELD + " AS {x}", COMMON_METRICS)},
           [{sql.for_each_metric(sql.METRIC_FIELD, RARE_ARCHIVE_METRICS)}] AS other_metrics
    FROM (SELECT *, {sql.for_each_metric(sql.FIELD + " AS {x}", _SOURCE_KEY_COLUMNS)} FROM {sql.split_lines("smart_monthly_lines")})
    WHERE regexp_full_match(file_name, 'smart_(2017(0[7-9]|1[0-2])|20180[1-7])_site[0-9]{{3}}[.]csv')
      AND len(fields) = len(names) AND NOT {sql.HAS_INVALID_NUMBER}
      AND regexp_full_match(concat(model, ',', dt), '[0-9]{{0,9}},[0-9]{{0,9}}')"""


def scan_period_range(spark: SparkSession, folder: str) -> DataFrame:
    """Export the archive as monthly CSV files, read back the training and validation months, and reconcile each."""
    output_path = create_scratch_folder(spark, "monthly-csv")
    write_csv(
        Fleet.tuned(spark, folder).table(LOGS),
        output_path,
        partition_by=["source_file"],
    )
    period = Period.spanning(FOREST_TRAINING, FOREST_VALIDATION)
    batch = ingest.read_csv_batch(
        spark,
        files.join(output_path, "source_file="),
        MONTHLY_FILE,
        period,
        multiline=True,
    )
    return ingest.build_reconciliation_report(batch)


SCAN_PERIOD_RANGE_SQL = f"""
    SELECT source_file, count(row_id) AS n_rows, count(row_id) - count(dt) AS n_invalid_days,
           count(*) FILTER (strftime(dt, 'smart_%Y%m.csv') != source_file) AS n_outside_month,
           min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT model || '_' || serial_number) AS n_disks,
           coalesce(sum(list_count([*COLUMNS('^smart_.*')])), 0)::BIGINT AS n_values
    FROM (SELECT 'smart_20180' || range || '.csv' AS source_file FROM range(3, 8))
    LEFT JOIN {sql.cast_telemetry("smart_logs")} USING (source_file) GROUP BY source_file"""


def load_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return both fault batches as one typed table, keeping every record."""
    fleet = Fleet.tuned(spark, folder)
    faults_df = ingest.store_faults(
        {name: fleet.table(name) for name in (FAULTS, EXTRA_FAULTS)},
        create_scratch_folder(spark, "faults"),
    )
    return faults_df.select(
        "source_table",
        "manufacturer",
        "model",
        "serial_number",
        "fault_time",
        "tag",
        "disk_key",
    )


LOAD_FAULTS_SQL = f"""
    SELECT source_table, manufacturer, model, serial_number, {sql.FAULT_TIME} AS fault_time, tag, disk_key
    FROM (
        SELECT 'fault_tags' AS source_table, * FROM fault_tags
        UNION ALL BY NAME SELECT 'fault_tags_extra' AS source_table, * FROM fault_tags_extra)"""


def union_telemetry_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union all rows of the archive, test sets and daily feed, with the rare metrics in one array column."""
    fleet = Fleet.tuned(spark, folder)
    combined_df = ingest.combine_sources(
        {name: fleet.table(name) for name in (LOGS, TEST_LOGS, DAILY)}
    )
    rare_metrics_expr = array_of(
        name if name in combined_df.columns else "double(NULL)" for name in RARE_METRICS
    )
    return combined_df.selectExpr(
        "source_table",
        "row_id",
        *_SOURCE_KEY_COLUMNS,
        *COMMON_METRICS,
        f"{rare_metrics_expr} AS other_metrics",
    )


UNION_TELEMETRY_SOURCES_SQL = f"""
    SELECT source_table, row_id, serial_number, manufacturer, model, dt, {sql.COMMON_METRIC_COLUMNS},
           [{sql.for_each_metric("{x}", RARE_METRICS)}] AS other_metrics
    FROM (
        SELECT 'smart_logs' AS source_table, * FROM {sql.cast_telemetry("smart_logs")}
        UNION ALL BY NAME SELECT 'smart_test_logs' AS source_table, * FROM {sql.cast_telemetry("smart_test_logs")}
        UNION ALL BY NAME SELECT 'smart_daily' AS source_table, * FROM {sql.cast_telemetry("smart_daily")})"""
