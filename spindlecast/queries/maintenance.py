"""Incremental table maintenance: build a table, then merge a later batch into it."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators.trailing import trailing
from spindlecast.panel import DISKS
from spindlecast.plans import maintenance
from spindlecast.plans.first_seen import build_first_seen, update_first_seen
from spindlecast.queries import sql
from spindlecast.queries.trailing import means_array_expr
from spindlecast.smart import MEAN_METRICS, MULTI_DAY_WINDOWS, COMMON_METRICS
from spindlecast.sources.fleet import (
    DAILY,
    EXTRA_FAULTS,
    FAULTS,
    LOGS,
    TEST_LOGS,
    Fleet,
)
from spindlecast.sources.scratch import create_scratch_folder

_IS_IN_SOURCE_FILE_MONTH = (
    "source_file = concat('smart_', year(dt) * 100 + month(dt), '.csv')"
)


def first_seen_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the first-seen table, upsert the daily feed, and return each disk with its merge action."""
    fleet = Fleet.tuned(spark, folder)
    table_path = create_scratch_folder(spark, "first-seen")
    build_first_seen(fleet, table_path)
    return update_first_seen(fleet.daily(()), table_path)


FIRST_SEEN_UPSERT_SQL = f"""
    SELECT {sql.DISK_KEY}, least(stored.first_time, delivered) AS first_time,
           CASE WHEN stored.first_time IS NULL THEN 'inserted' WHEN delivered < stored.first_time THEN 'moved_earlier'
                ELSE 'unchanged' END AS merge_action
    FROM {sql.FIRST_SEEN} stored
    FULL JOIN (SELECT {sql.DISK_KEY}, min(dt) AS delivered FROM {sql.DAILY} GROUP BY ALL) USING ({sql.DISK_KEY})"""


def telemetry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the last-received reading per disk and day from the archive and test sets, then upsert the daily feed."""
    fleet = Fleet.tuned(spark, folder)
    table_path = create_scratch_folder(spark, "latest-readings")
    maintenance.build_latest_readings(
        {LOGS: fleet.logs(), TEST_LOGS: fleet.test_logs()}, table_path
    )
    merged_df = maintenance.merge_latest_readings({DAILY: fleet.daily()}, table_path)
    return merged_df.selectExpr(
        *DISKS.entity_day, "source_table", "row_id", *COMMON_METRICS
    )


TELEMETRY_UPSERT_SQL = f"""
    SELECT {sql.DISK_KEY}, dt, source_table, row_id, {sql.COMMON_METRIC_COLUMNS}
    FROM (
        SELECT 'smart_logs' AS source_table, 1 AS precedence, * FROM {sql.LOGS}
        UNION ALL BY NAME SELECT 'smart_test_logs' AS source_table, 2 AS precedence, * FROM {sql.TEST_LOGS}
        UNION ALL BY NAME SELECT 'smart_daily' AS source_table, 3 AS precedence, * FROM {sql.DAILY})
    QUALIFY row_number() OVER (PARTITION BY {sql.DISK_KEY}, dt ORDER BY precedence DESC, file_day DESC, row_id DESC) = 1"""


def history_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write trailing means for rows in their own month's file, merge the rest as late arrivals, and return the changes."""
    logs_df = Fleet.tuned(spark, folder).logs(MEAN_METRICS)
    table_path = create_scratch_folder(spark, "trailing-means")
    mean_features = trailing("mean", MEAN_METRICS, MULTI_DAY_WINDOWS)
    maintenance.build_trailing_table(
        logs_df.filter(_IS_IN_SOURCE_FILE_MONTH), table_path, mean_features
    )
    changed_df = maintenance.refresh_trailing_table(
        logs_df.filter(f"NOT {_IS_IN_SOURCE_FILE_MONTH}"), table_path, mean_features
    )
    return changed_df.selectExpr(
        *DISKS.identity,
        "merge_action",
        *(means_array_expr(metric, MULTI_DAY_WINDOWS) for metric in MEAN_METRICS),
    )


_MEANS = f"[{', '.join(sql.trailing_agg('avg', days) for days in MULTI_DAY_WINDOWS)}] AS {{x}}_means"
HISTORY_FEATURE_REFRESH_SQL = f"""
    SELECT {sql.ID_COLUMNS},
           CASE WHEN late THEN 'inserted'
                WHEN {sql.trailing_agg("bool_or", 30).format(x="late")} THEN 'refreshed' END AS merge_action,
           {sql.for_each_metric(_MEANS, MEAN_METRICS)}
    FROM (SELECT *, source_file != strftime(dt, 'smart_%Y%m.csv') AS late FROM {sql.LOGS})
    QUALIFY merge_action IS NOT NULL"""


def relabel_after_new_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Build the label table from the first fault batch, apply the second batch, and return the updated readings."""
    fleet = Fleet.tuned(spark, folder)
    table_path = create_scratch_folder(spark, "labels")
    maintenance.build_label_table(fleet.logs(()), fleet.faults([FAULTS]), table_path)
    return maintenance.apply_new_faults(fleet.faults([EXTRA_FAULTS]), table_path)


RELABEL_AFTER_NEW_FAULTS_SQL = f"""
    SELECT {sql.ID_COLUMNS}, old_fault_time, fault_time, old_label, label
    FROM {sql.join_first_fault(sql.LOGS)} JOIN (
        SELECT row_id, fault_time AS old_fault_time, label AS old_label
        FROM {sql.join_first_fault(sql.LOGS, sql.faults("fault_tags"))}
    ) USING (row_id)
    WHERE fault_time IS DISTINCT FROM old_fault_time"""
