"""Lag, change and usage features for every reading in the archive."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.columns import array_of, named
from spindlecast.functions.metrics import or_missing
from spindlecast.functions.usage import POWER_ON_DAYS, USAGE_FEATURES
from spindlecast.models.ensemble import FOREST
from spindlecast.models.inputs import ChangeInputs
from spindlecast.operators import changes
from spindlecast.operators.labels import label_by_first_fault
from spindlecast.operators.ranking import top_per_group
from spindlecast.panel import DISKS
from spindlecast.plans.training_set import build_change_features
from spindlecast.queries import sql
from spindlecast.smart import (
    ALERTS_PER_DAY,
    ERROR_COUNTERS,
    LEVEL_METRICS,
    LOOKBACK_DAYS,
    USED_METRICS,
)
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.model_store import load_feature_lists

VALUE_AND_LAG_COLUMNS = tuple(
    column for name in LEVEL_METRICS for column in (name, f"{name}_shift")
)


def _used_metrics_array_sql(suffix: str) -> str:
    return array_of(name + suffix for name in USED_METRICS)


def lag_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading with the date and values of its disk's previous reading, without forward-filling."""
    lagged_df = changes.with_previous_row(
        Fleet.tuned(spark, folder).logs(USED_METRICS), ["dt", *USED_METRICS]
    )
    return lagged_df.selectExpr(
        *DISKS.identity,
        "dt_shift AS previous_dt",
        *USED_METRICS,
        f"{_used_metrics_array_sql('_shift')} AS shifts",
    )


LAG_METRICS_SQL = f"""
    SELECT {sql.ID_COLUMNS}, lag(dt) OVER disk AS previous_dt, {sql.for_each_metric("{x}", USED_METRICS)},
           [{sql.for_each_metric("lag({x}) OVER disk", USED_METRICS)}] AS shifts
    FROM {sql.LOGS} WINDOW disk AS (PARTITION BY {sql.DISK_KEY} ORDER BY dt, row_id)"""


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each reading's missing metrics with the disk's last known values."""
    filled_df = changes.forward_fill(
        Fleet.tuned(spark, folder).logs(USED_METRICS), USED_METRICS
    )
    return filled_df.selectExpr(*DISKS.identity, *USED_METRICS)


FORWARD_FILL_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric("last_value({x} IGNORE NULLS) OVER so_far AS {x}", USED_METRICS)}
    FROM {sql.LOGS} WINDOW so_far AS (PARTITION BY {sql.DISK_KEY} ORDER BY dt, row_id)"""


def change_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's forward-filled metrics with arrays of their lags, differences and capped change rates."""
    lagged_df = changes.with_previous_values(
        Fleet.tuned(spark, folder).logs(USED_METRICS), USED_METRICS
    )
    arrays = {
        "shifts": _used_metrics_array_sql("_shift"),
        "diffs": _used_metrics_array_sql("_diff"),
        "diff_rates": _used_metrics_array_sql("_diff_rate"),
    }
    return changes.with_changes(lagged_df, USED_METRICS).selectExpr(
        *DISKS.identity, *USED_METRICS, *named(arrays)
    )


CHANGE_FEATURES_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric(sql.FORWARD_FILLED + " AS {x}", USED_METRICS)},
           [{sql.for_each_metric("{x}_shift", USED_METRICS)}] AS shifts,
           [{sql.for_each_metric(sql.FORWARD_FILLED + " - {x}_shift", USED_METRICS)}] AS diffs,
           [{sql.for_each_metric(sql.CHANGE_RATE, USED_METRICS)}] AS diff_rates
    FROM {sql.with_lag(sql.LOGS, USED_METRICS)}"""


def bounded_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's forward-filled and lagged values, limited to the lookback window used for scoring."""
    lagged_df = changes.with_previous_values(
        Fleet.tuned(spark, folder).logs(LEVEL_METRICS), LEVEL_METRICS, LOOKBACK_DAYS
    )
    return changes.fill_from_previous(lagged_df, LEVEL_METRICS).selectExpr(
        *DISKS.identity, *VALUE_AND_LAG_COLUMNS
    )


BOUNDED_LOOKBACK_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric(sql.FORWARD_FILLED + " AS {x}, {x}_shift", LEVEL_METRICS)}
    FROM {sql.with_bounded_lag(sql.LOGS, LEVEL_METRICS)}"""


def usage_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sector health, I/O volume, and usage per day and per power cycle from each reading's own values."""
    return (
        Fleet.tuned(spark, folder)
        .logs()
        .selectExpr(
            *DISKS.identity, f"{POWER_ON_DAYS} AS power_on_days", *named(USAGE_FEATURES)
        )
    )


USAGE_FEATURES_SQL = f"""
    SELECT {sql.ID_COLUMNS}, smart_9raw / 24 AS power_on_days, {sql.usage_columns("power_on_days")} FROM {sql.LOGS}"""


def change_acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure error counter acceleration: the current difference, the previous difference, and their signed ratio."""
    acceleration_df = changes.with_acceleration(
        Fleet.tuned(spark, folder).logs(ERROR_COUNTERS), ERROR_COUNTERS
    )
    columns = (
        name + suffix
        for name in ERROR_COUNTERS
        for suffix in ("_diff", "_diff_shift", "_diff_ratio")
    )
    return acceleration_df.selectExpr(*DISKS.identity, *columns)


_ACCELERATION = """
    {x}_diff, lag({x}_diff) OVER disk AS {x}_diff_shift, {x}_diff / nullif({x}_diff_shift, 0) AS {x}_diff_ratio"""
CHANGE_ACCELERATION_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric(_ACCELERATION, ERROR_COUNTERS)}
    FROM (
        SELECT *, {sql.for_each_metric(sql.FORWARD_FILLED + " - {x}_shift AS {x}_diff", ERROR_COUNTERS)}
        FROM {sql.with_lag(sql.LOGS, ERROR_COUNTERS)})
    WINDOW disk AS (PARTITION BY {sql.DISK_KEY} ORDER BY dt, row_id)"""


def daily_top_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a watch list of each day's top readings by reallocated sector change rate. No model is required."""
    metrics = ["smart_5raw"]
    lagged_df = changes.with_previous_values(
        Fleet.tuned(spark, folder).logs(metrics), metrics
    )
    rates_df = changes.with_changes(lagged_df, metrics, rate_cap=None).selectExpr(
        *DISKS.identity, f"{or_missing('smart_5raw_diff_rate')} AS change_rate"
    )
    top_df = top_per_group(
        rates_df,
        ["dt"],
        ["change_rate DESC", *DISKS.keys, "row_id"],
        ALERTS_PER_DAY,
        "change_rank",
    )
    return top_df.select("dt", "change_rank", "row_id", *DISKS.keys, "change_rate")


_REMAPPING_RATES = f"""(
    SELECT *, smart_5raw_shift AS previous,
           coalesce(abs((coalesce(smart_5raw, previous) - previous) / nullif(previous, 0)), -1) AS pred
    FROM {sql.with_lag(sql.LOGS, ["smart_5raw"])})"""
DAILY_TOP_CHANGES_SQL = f"""
    SELECT dt, alert_rank AS change_rank, row_id, {sql.DISK_KEY}, pred AS change_rate
    FROM {sql.top_scores(_REMAPPING_RATES)}"""


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the archive's feature matrix: the saved forest's features as one array in saved order, plus the label."""
    fleet = Fleet.tuned(spark, folder)
    inputs = ChangeInputs(load_feature_lists(spark, folder, FOREST).inputs)
    labelled_df = label_by_first_fault(
        build_change_features(fleet.logs(inputs.metrics), inputs), fleet.faults()
    )
    return labelled_df.selectExpr(
        *DISKS.identity,
        f"{array_of(map(or_missing, inputs.names))} AS features",
        "label",
    )


ASSEMBLE_FEATURES_SQL = f"""
    WITH inputs AS (FROM {sql.forest_inputs(sql.with_lag(sql.LOGS, LEVEL_METRICS))}),
    vectors AS (
        SELECT row_id, list(value ORDER BY seq_no) AS features
        FROM (
            UNPIVOT (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id, serial_number, dt))::DOUBLE, -1) FROM inputs)
            ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE value
        ) JOIN feature_manifest USING (feature)
        WHERE ensemble = 'forest' AND list_name = 'input' GROUP BY row_id)
    SELECT {sql.ID_COLUMNS}, features, label FROM {sql.join_first_fault("inputs")} JOIN vectors USING (row_id)"""
