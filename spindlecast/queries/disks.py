"""Per-disk queries: fleet membership, first-seen dates and reporting activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators import disks
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.plans.first_seen import build_first_seen
from spindlecast.queries import sql
from spindlecast.smart import (
    BOOSTED_SCORING,
    FOREST_VALIDATION,
    LEVEL_METRICS,
    MAX_METRICS,
    MONTH_DAYS,
    SCORED_TEST_SET,
    USED_METRICS,
)
from spindlecast.sources.fleet import LOGS, TEST_LOGS, Fleet
from spindlecast.sources.scratch import create_scratch_folder

RECENT_ROWS_PER_DISK = 30


def first_seen_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the date on which each disk first appears in the archive or a test set."""
    return build_first_seen(
        Fleet.tuned(spark, folder), create_scratch_folder(spark, "first-seen")
    )


FIRST_SEEN_TABLE_SQL = f"FROM {sql.FIRST_SEEN}"


def disk_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive and test set reading with the number of days since its disk was first seen."""
    fleet = Fleet.tuned(spark, folder)
    archive_df = fleet.logs(()).selectExpr(f"'{LOGS}' AS source_table", *DISKS.identity)
    test_df = fleet.test_logs(()).selectExpr(
        f"'{TEST_LOGS}' AS source_table", *DISKS.identity
    )
    age_df = disks.with_age(
        archive_df.unionByName(test_df),
        build_first_seen(fleet, create_scratch_folder(spark, "first-seen")),
    )
    return age_df.select("source_table", *DISKS.identity, "first_time", "time_to_first")


DISK_AGE_SQL = f"""
    SELECT source_table, {sql.ID_COLUMNS}, first_time, (dt - first_time)::INT AS time_to_first
    FROM (
        SELECT 'smart_logs' AS source_table, {sql.ID_COLUMNS} FROM {sql.LOGS}
        UNION ALL SELECT 'smart_test_logs', {sql.ID_COLUMNS} FROM {sql.TEST_LOGS}
    ) JOIN {sql.FIRST_SEEN} USING ({sql.DISK_KEY})"""


def restrict_to_active(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the archive to the disks in the test set being scored."""
    fleet = Fleet.tuned(spark, folder)
    history_df = disks.filter_to_active_disks(
        fleet.logs(LEVEL_METRICS), fleet.test_logs((), test_set=SCORED_TEST_SET)
    )
    return disks.with_unique_id(history_df).selectExpr(
        *DISKS.identity, "unique_id", *LEVEL_METRICS
    )


RESTRICT_TO_ACTIVE_SQL = f"""
    SELECT {sql.ID_COLUMNS}, serial_number || '_' || model AS unique_id, {sql.for_each_metric("{x}", LEVEL_METRICS)}
    FROM {sql.LOGS} SEMI JOIN (FROM {sql.TEST_LOGS} WHERE test_set = 'b') USING ({sql.DISK_KEY})"""


def scoring_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each disk to be scored, count the days with archive readings in the 30 days before the scoring period."""
    fleet = Fleet.tuned(spark, folder)
    history_end = BOOSTED_SCORING.start - timedelta(1)
    scoring_df = fleet.test_logs((), BOOSTED_SCORING, SCORED_TEST_SET)
    return disks.history_coverage(
        scoring_df,
        fleet.logs((), Period(history_end, history_end).with_lead_in(MONTH_DAYS - 1)),
    )


SCORING_COVERAGE_SQL = f"""
    SELECT {sql.DISK_KEY}, count(DISTINCT dt) AS history_days, max(dt) AS last_history_dt
    FROM (SELECT DISTINCT {sql.DISK_KEY} FROM {sql.TEST_LOGS} WHERE test_set = 'b' AND {sql.AUGUST})
    LEFT JOIN (FROM {sql.LOGS} WHERE dt BETWEEN DATE '2018-07-02' AND DATE '2018-07-31') USING ({sql.DISK_KEY})
    GROUP BY ALL"""


def one_day_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last validation day's readings with each disk's means and maxima over the preceding 30 days."""
    day = FOREST_VALIDATION.end
    statistics = ("mean", "max")
    readings_df = Fleet.tuned(spark, folder).logs(
        MAX_METRICS, Period(day, day).with_lead_in(MONTH_DAYS)
    )
    return disks.day_with_history(readings_df, day, MAX_METRICS, statistics).selectExpr(
        *DISKS.identity,
        *(
            column
            for metric in MAX_METRICS
            for column in (metric, f"{metric}_mean", f"{metric}_max")
        ),
    )


_MONTH_STATS = f"{{x}}, {sql.trailing_agg('avg', 30)} AS {{x}}_mean, {sql.trailing_agg('max', 30)} AS {{x}}_max"
ONE_DAY_HISTORY_STATS_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric(_MONTH_STATS, MAX_METRICS)} FROM {sql.LOGS} QUALIFY dt = DATE '2018-07-31'"""


def earliest_row_per_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each disk's earliest row, which records its condition when it joined the fleet."""
    return disks.get_earliest_rows(
        Fleet.tuned(spark, folder).logs(USED_METRICS)
    ).selectExpr(*DISKS.identity, *USED_METRICS)


EARLIEST_ROW_PER_DISK_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric("{x}", USED_METRICS)} FROM {sql.LOGS}
    QUALIFY row_number() OVER (PARTITION BY {sql.DISK_KEY} ORDER BY dt, row_id) = 1"""


def latest_rows_per_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each disk's 30 most recent readings, ranked newest first."""
    latest_df = disks.get_latest_rows(
        Fleet.tuned(spark, folder).logs(LEVEL_METRICS), RECENT_ROWS_PER_DISK
    )
    return latest_df.selectExpr(*DISKS.identity, "recency", *LEVEL_METRICS)


LATEST_ROWS_PER_DISK_SQL = f"""
    SELECT {sql.ID_COLUMNS}, (row_number() OVER (PARTITION BY {sql.DISK_KEY} ORDER BY dt DESC, row_id DESC))::INT AS recency,
           {sql.for_each_metric("{x}", LEVEL_METRICS)}
    FROM {sql.LOGS} QUALIFY recency <= 30"""


def disk_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each disk's reporting date range and summary statistics for its temperature and wear metrics."""
    return disks.summarize_disks(
        Fleet.tuned(spark, folder).logs(MAX_METRICS), MAX_METRICS
    )


_STATISTICS = """
    count({x}) AS {x}_count, avg({x}) AS {x}_mean, min({x}) AS {x}_min, max({x}) AS {x}_max, sum({x}) AS {x}_sum,
    stddev_samp({x}) AS {x}_std"""
DISK_STATS_SQL = f"""
    SELECT {sql.DISK_KEY}, count(*) AS n_rows, count(DISTINCT dt) AS n_days, min(dt) AS first_dt, max(dt) AS last_dt,
           {sql.for_each_metric(_STATISTICS, MAX_METRICS)}
    FROM {sql.LOGS} GROUP BY ALL"""


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each disk's reporting gaps and flag those that exceed the scoring lookback."""
    return disks.find_reporting_gaps(Fleet.tuned(spark, folder).logs(()))


REPORTING_GAPS_SQL = f"""
    SELECT {sql.DISK_KEY}, dt AS last_dt, lead(dt) OVER (PARTITION BY {sql.DISK_KEY} ORDER BY dt) AS next_dt,
           (next_dt - dt - 1)::INT AS missing_days, next_dt > dt + 21 AS exceeds_lookback
    FROM (SELECT DISTINCT {sql.DISK_KEY}, dt FROM {sql.LOGS}) QUALIFY missing_days > 0"""


def approx_active_disks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct disks reporting on each day and within the scoring lookback, per disk model."""
    return disks.fleet_size(Fleet.tuned(spark, folder).logs(()))
