"""Ingest source files into typed tables and report everything that could not be read."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from spindlecast.functions.columns import aggregate
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.smart import COMMON_METRICS, get_metric_columns
from spindlecast.sources import files
from spindlecast.sources.csv_files import read_csv
from spindlecast.sources.csv_lines import (
    KEY_COLUMNS,
    STATUS_OK,
    find_files_missing_columns,
    parse_lines,
    read_lines,
)
from spindlecast.sources.faults import union_fault_records
from spindlecast.sources.scratch import materialize
from spindlecast.sources.tables import (
    DatePartitionedTable,
    create_small_df,
    write_table,
)
from spindlecast.sources.telemetry import union_by_name, cast_telemetry

log = logging.getLogger(__name__)


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and `verdict`. Nothing is written."""
    return aggregate(
        parse_lines(lines_df, ()),
        ["file_name", "verdict"],
        {"n_lines": "count(*)", "first_line_no": "min(line_no)"},
    )


def load_lines(
    lines_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    metrics: Sequence[str] = COMMON_METRICS,
) -> DataFrame:
    """Append valid lines to the typed, date-partitioned table, and quarantine the others with their reason.

    Lines are keyed by file name and line number, so reloading a file adds no rows to either. Returns the full table.
    """
    spark = lines_df.sparkSession
    line_keys = ["file_name", "line_no"]
    columns = [
        "line_id",
        *line_keys,
        "serial_number",
        "manufacturer",
        "model",
        "dt",
        *metrics,
    ]
    parsed_df = materialize(
        parse_lines(lines_df, metrics).selectExpr(
            *columns,
            "verdict",
            f"if(verdict = '{STATUS_OK}', NULL, line_text) AS line_text",
        )
    )

    rejected_df = parsed_df.filter(f"verdict != '{STATUS_OK}'").selectExpr(
        *line_keys, "line_id", "line_text", "verdict AS reason"
    )
    if files.exists(spark, quarantine_path):
        rejected_df = rejected_df.join(
            spark.read.schema(rejected_df.schema).parquet(quarantine_path),
            line_keys,
            "left_anti",
        )
    rejected_df.hint("rebalance").write.parquet(quarantine_path, mode="append")

    valid_df = parsed_df.filter(f"verdict = '{STATUS_OK}'").selectExpr(*columns)
    table = DatePartitionedTable(spark, table_path)
    table.append_new(valid_df, line_keys)
    return table.read(valid_df.schema)


def load_files(
    spark: SparkSession,
    csv_paths: Sequence[str],
    table_path: str,
    quarantine_path: str,
    metrics: Sequence[str] = COMMON_METRICS,
) -> DataFrame:
    """Load CSV files with `load_lines`. Line ids continue from the highest id in the table or the quarantine."""
    existing_paths = (
        path for path in (table_path, quarantine_path) if files.exists(spark, path)
    )
    id_dfs = map(spark.read.schema("line_id bigint").parquet, existing_paths)
    first_id = max(
        (df.selectExpr("coalesce(max(line_id) + 1, 0)").first()[0] for df in id_dfs),
        default=0,
    )
    return load_lines(
        read_lines(spark, csv_paths, first_id), table_path, quarantine_path, metrics
    )


@dataclass(frozen=True)
class MetricScan:
    """Scan result: valid rows, rejected files with their missing columns in `lacking`, and the malformed line count."""

    rows: DataFrame
    refused: DataFrame
    n_unreadable: int


def scan_metrics(
    lines_df: DataFrame,
    metrics: Sequence[str],
    report_path: str,
    keep_cols: Sequence[str] = (),
) -> MetricScan:
    """Read only the key columns and `metrics` from wide files, without validating the other columns.

    A file missing a required column is rejected entirely, since a model would treat the absent metric as a missing
    reading. Rejected files are listed in a table at `report_path`. `keep_cols` are passed through from `lines_df`.
    """
    rejected_files_df = write_table(
        find_files_missing_columns(lines_df, [*KEY_COLUMNS, *metrics]), report_path
    )
    if n_rejected := rejected_files_df.count():
        log.warning(
            "%d files were refused; %s lists them with the columns that they lack",
            n_rejected,
            report_path,
        )
    parsed_df = parse_lines(lines_df, metrics, check_all_metrics=False).filter(
        "has_all_columns"
    )
    parsed_df = materialize(
        parsed_df.selectExpr(
            "line_id", *keep_cols, *KEY_COLUMNS, *dict.fromkeys(metrics), "verdict"
        )
    )
    n_unreadable = parsed_df.filter(f"verdict != '{STATUS_OK}'").count()
    log.log(
        logging.WARNING if n_unreadable else logging.INFO,
        "%d lines were unreadable",
        n_unreadable,
    )
    return MetricScan(
        parsed_df.filter(f"verdict = '{STATUS_OK}'").drop("verdict"),
        rejected_files_df,
        n_unreadable,
    )


def store_faults(sources: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Write the fault records from all sources to one table, and log how many are unusable for labelling."""
    faults_df = write_table(union_fault_records(sources), output_path)
    n_records, n_null_keys, n_null_dates = faults_df.selectExpr(
        "count(*)",
        "count_if(serial_number IS NULL OR model IS NULL)",
        "count_if(fault_time IS NULL)",
    ).first()
    log.log(
        logging.WARNING if n_null_keys or n_null_dates else logging.INFO,
        "of %d fault records, %d lack a disk key and %d a valid date",
        n_records,
        n_null_keys,
        n_null_dates,
    )
    return faults_df


def combine_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `cast_telemetry` to each table and union by column name, recording the table's name in `source_table`."""
    return union_by_name(
        cast_telemetry(df).select(lit(name).alias("source_table"), "*")
        for name, df in sources.items()
    )


def resolve_period_files(template: str, period: Period) -> dict[str, Period]:
    """Expand a `strftime` template over `period`, mapping each file name (e.g. one per month) to its date range."""
    period_by_file: dict[str, Period] = {}
    for offset in range(period.n_days):
        day = period.start + timedelta(offset)
        name = day.strftime(template)
        period_by_file[name] = Period(
            period_by_file[name].start if name in period_by_file else day, day
        )
    return period_by_file


@dataclass(frozen=True)
class CsvFileBatch:
    """The CSV files for a period: all `requested` files, the `missing` ones, and the `rows` read from the rest."""

    requested: dict[str, Period]
    missing: list[str]
    rows: DataFrame


def read_csv_batch(
    spark: SparkSession,
    prefix: str,
    template: str,
    period: Period,
    multiline: bool = False,
) -> CsvFileBatch:
    """Read the CSV files at `prefix + template` for `period`, using each file's own header and adding `source_file`."""
    requested = resolve_period_files(template, period)
    missing = [name for name in requested if not files.exists(spark, prefix + name)]
    if missing:
        log.warning("missing files for %s: %s", period, ", ".join(missing))
    file_dfs = [
        read_csv(spark, prefix + name, multiline=multiline).withColumn(
            "source_file", lit(name)
        )
        for name in requested
        if name not in missing
    ]
    empty_fallback = [
        create_small_df(
            spark, [], "serial_number string, model int, dt string, source_file string"
        )
    ]
    return CsvFileBatch(requested, missing, union_by_name(file_dfs or empty_fallback))


def build_reconciliation_report(batch: CsvFileBatch) -> DataFrame:
    """Count the rows, disks, finite values, and invalid or out-of-range dates in each requested file."""
    df = cast_telemetry(batch.rows)
    in_period_cases = " ".join(
        f"WHEN {index} THEN {period.holds()}"
        for index, period in enumerate(batch.requested.values(), 1)
    )
    non_null_flags = [
        f"int({name} IS NOT NULL)" for name in get_metric_columns(df.columns)
    ]
    disk_stats_df = aggregate(
        df.withColumn(
            "file_no", array_position(lit(list(batch.requested)), col("source_file"))
        ),
        ["source_file", *DISKS.keys],
        {
            "n_rows": "count(*)",
            "n_invalid_days": "count_if(dt IS NULL)",
            "n_outside_month": f"count_if(NOT CASE file_no {in_period_cases} END)",
            "first_dt": "min(dt)",
            "last_dt": "max(dt)",
            "n_values": f"sum({' + '.join(non_null_flags) or 0})",
        },
    )
    requested_files_df = create_small_df(
        df.sparkSession, [(name,) for name in batch.requested], "source_file string"
    )
    return aggregate(
        union_by_name([disk_stats_df, requested_files_df]),
        ["source_file"],
        {
            **{
                name: f"coalesce(sum({name}), 0)"
                for name in ("n_rows", "n_invalid_days", "n_outside_month")
            },
            "first_dt": "min(first_dt)",
            "last_dt": "max(last_dt)",
            "n_disks": "count(serial_number, model)",
            "n_values": "coalesce(sum(n_values), 0)",
        },
    )
