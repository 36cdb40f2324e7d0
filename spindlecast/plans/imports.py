"""Convert a fleet's CSV files into the Parquet input tables that all other jobs read."""

import fnmatch
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, map_from_arrays

from spindlecast import settings
from spindlecast.functions.columns import add_columns, aggregate
from spindlecast.operators.ranking import with_sums_before
from spindlecast.period import Period
from spindlecast.plans.ingest import CsvFileBatch, resolve_period_files, read_csv_batch
from spindlecast.smart import ARCHIVE_METRICS
from spindlecast.sources.csv_files import read_csv
from spindlecast.sources.csv_lines import STATUS_OK, parse_lines
from spindlecast.sources.feed import DailyFeed
from spindlecast.sources.scratch import materialize
from spindlecast.sources.tables import write_table
from spindlecast.sources.telemetry import union_by_name, cast_telemetry

log = logging.getLogger(__name__)

# Generated ids use 33 bits for the row within a partition and 14 for a daily file's partitions, leaving 16 for the day.
_ID_BITS_PER_DAY = 47


def import_monthly_logs(
    spark: SparkSession, template: str, period: Period, output_path: str
) -> DataFrame:
    """Import the files for `period` that match a template such as `logs/smart_%Y%m.csv`, adding `source_file`."""
    return _write_with_row_ids(_read_run(spark, template, period).rows, output_path)


@dataclass(frozen=True)
class ArchiveImport:
    """Import result: the archive table, the quarantined lines with their `reason`, and patterns that had no file."""

    archive: DataFrame
    rejected: DataFrame
    missing: list[str]


def import_monthly_lines(
    lines_df: DataFrame,
    template: str,
    period: Period,
    output_path: str,
    quarantine_path: str,
    metrics: Sequence[str] = ARCHIVE_METRICS,
) -> ArchiveImport:
    """Build the archive from the lines of monthly files, which may have differing headers and malformed lines.

    `template` supports `strftime` fields and wildcards, e.g. `smart_%Y%m_site*.csv`. The archive preserves the data as
    delivered, including duplicates, null keys and invalid dates. `row_id` starts at 1, ordered by file name and line.
    Both tables are overwritten, so a rerun produces the same rows and ids.
    """
    patterns = list(resolve_period_files(template, period))
    pattern_index = array_position(array(*map(_file_name_matches, patterns)), True)
    matched_indices = {
        row[0]
        for row in lines_df.select("file_name")
        .distinct()
        .select(pattern_index)
        .distinct()
        .collect()
    }
    if missing := [
        pattern
        for index, pattern in enumerate(patterns, 1)
        if index not in matched_indices
    ]:
        log.warning("missing files for %s: %s", period, ", ".join(missing))

    line_cols = ["file_name", "line_no", "line_id"]
    value_cols = ["serial_number", "manufacturer", "model", "dt", *metrics]
    parsed_df = materialize(
        parse_lines(
            lines_df.filter(_file_name_matches(*patterns)), metrics, as_readings=False
        ).selectExpr(
            *line_cols,
            *value_cols,
            "verdict AS reason",
            f"if(verdict = '{STATUS_OK}', NULL, line_text) AS line_text",
        )
    )
    rejected_df = write_table(
        parsed_df.filter(f"reason != '{STATUS_OK}'").select(
            *line_cols, "line_text", "reason"
        ),
        quarantine_path,
    )
    numbered_df = _with_sequential_row_ids(parsed_df.filter(f"reason = '{STATUS_OK}'"))
    archive_df = write_table(
        numbered_df.selectExpr("row_id", "file_name AS source_file", *value_cols),
        output_path,
    )
    return ArchiveImport(archive_df, rejected_df, missing)


def import_daily_files(
    spark: SparkSession, template: str, period: Period, output_path: str
) -> DataFrame:
    """Import the files for `period` that match a template such as `feed/smart_%Y%m%d.csv`, adding `file_day`."""
    batch = _read_run(spark, template, period)
    day_by_file = map_from_arrays(
        lit(list(batch.requested)),
        lit([file_period.end for file_period in batch.requested.values()]),
    )
    dated_df = batch.rows.withColumn("file_day", day_by_file[col("source_file")]).drop(
        "source_file"
    )
    return _write_with_row_ids(dated_df, output_path)


def deliver_daily_file(feed: DailyFeed, csv_path: str, day: date) -> DataFrame:
    """Write a daily CSV file to a streaming feed and return the feed's rows for that day. Row ids increase by day."""
    row_id_expr = f"shiftleft(bigint(unix_date(DATE '{day}')), {_ID_BITS_PER_DAY}) + monotonically_increasing_id()"
    df = add_columns(
        read_csv(feed.spark, csv_path),
        {"row_id": row_id_expr, "file_day": f"DATE '{day}'"},
    )
    feed.deliver(df.select(*(name for name in feed.schema.names if name in df.columns)))
    return feed.read_days([day])


def import_test_sets(
    spark: SparkSession, path_by_set: Mapping[str, str], output_path: str
) -> DataFrame:
    """Import one file per set of disks to be scored, recording the set's name in `test_set`."""
    test_dfs = (
        read_csv(spark, path).withColumn("test_set", lit(name))
        for name, path in path_by_set.items()
    )
    return _write_with_row_ids(union_by_name(test_dfs), output_path)


def import_faults(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Import a fault file without transforming it."""
    return write_table(read_csv(spark, csv_path), output_path)


def _file_name_matches(*patterns: str) -> Column:
    alternatives = "|".join(fnmatch.translate(pattern) for pattern in patterns)
    return col("file_name").rlike(rf"\A(?:{alternatives})\z")


def _with_sequential_row_ids(lines_df: DataFrame) -> DataFrame:
    """Add a gapless `row_id`. Lines are numbered in blocks so that a large file is distributed across many tasks."""
    block_keys = ["file_name", "_block"]
    blocked_df = lines_df.selectExpr(
        "*", f"line_no DIV {settings.get_chunk_rows(lines_df.sparkSession)} AS _block"
    )
    offsets_df = with_sums_before(
        aggregate(blocked_df, block_keys, {"_size": "count(*)"}),
        {"_start": "_size"},
        (),
        block_keys,
    )
    row_number_expr = "row_number() OVER (PARTITION BY file_name, _block ORDER BY line_no, line_id) AS _in_block"
    return (
        blocked_df.selectExpr("*", row_number_expr)
        .join(offsets_df, block_keys)
        .selectExpr("*", "_start + _in_block AS row_id")
    )


def _read_run(spark: SparkSession, template: str, period: Period) -> CsvFileBatch:
    directory, separator, name_template = template.rpartition("/")
    batch = read_csv_batch(spark, directory + separator, name_template, period)
    if len(batch.missing) == len(batch.requested):
        raise FileNotFoundError(f"{template} names no file in {period}")
    return batch


def _write_with_row_ids(df: DataFrame, output_path: str) -> DataFrame:
    # The union preserves file order in its partitions, so the generated ids increase in delivery order.
    return write_table(
        cast_telemetry(df.drop("row_id")).selectExpr(
            "monotonically_increasing_id() AS row_id", "*"
        ),
        output_path,
    )
