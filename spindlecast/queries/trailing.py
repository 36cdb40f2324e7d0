"""Trailing-window statistics for the archive, and the boosted model's feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.columns import array_of
from spindlecast.operators.trailing import (
    deviation_name,
    trailing,
    with_anomaly_score,
    with_deviations,
    with_trailing,
)
from spindlecast.panel import DISKS
from spindlecast.plans.history_tables import (
    TARGET,
    build_scoring_table,
    build_training_table,
)
from spindlecast.queries import sql
from spindlecast.smart import (
    DEVIATION_METRICS,
    MAX_METRICS,
    MEAN_METRICS,
    MULTI_DAY_WINDOWS,
    ABS_DEVIATION_WINDOWS,
    USED_METRICS,
    WINDOWS,
)
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.scratch import create_scratch_folder


def means_array_expr(metric: str, windows: Sequence[int] = WINDOWS) -> str:
    return f"{array_of(mean.name for mean in trailing('mean', [metric], windows))} AS {metric}_means"


def diffs_array(metric: str) -> str:
    return f"{array_of(deviation_name(metric, days) for days in WINDOWS)} AS {metric}_diffs"


def _mean_and_max_exprs(metrics: Sequence[str]) -> list[str]:
    array_exprs = []
    for metric in metrics:
        array_exprs.append(means_array_expr(metric))
        if metric in MAX_METRICS:
            max_stats = trailing("max", [metric], MULTI_DAY_WINDOWS)
            array_exprs.append(
                f"{array_of(stat.name for stat in max_stats)} AS {metric}_maxima"
            )
    return array_exprs


def _mean_and_max_sql(metrics: Sequence[str]) -> str:
    means = f"[{', '.join(sql.trailing_agg('avg', days) for days in WINDOWS)}] AS {{x}}_means"
    maxima = f"[{', '.join(sql.trailing_agg('max', days) for days in MULTI_DAY_WINDOWS)}] AS {{x}}_maxima"
    return ", ".join(
        sql.for_each_metric(
            f"{means}, {maxima}" if name in MAX_METRICS else means, [name]
        )
        for name in metrics
    )


def trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's trailing means and maxima as per-metric arrays, with the shortest window first."""
    stats = trailing("mean", MAX_METRICS) + trailing(
        "max", MAX_METRICS, MULTI_DAY_WINDOWS
    )
    features_df = with_trailing(Fleet.tuned(spark, folder).logs(MAX_METRICS), stats)
    return features_df.selectExpr(*DISKS.identity, *_mean_and_max_exprs(MAX_METRICS))


TRAILING_STATS_SQL = (
    f"SELECT {sql.ID_COLUMNS}, {_mean_and_max_sql(MAX_METRICS)} FROM {sql.LOGS}"
)


def trailing_std(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each metric's sample standard deviation over each multi-day trailing window."""
    std_stats = trailing("std", DEVIATION_METRICS, MULTI_DAY_WINDOWS)
    features_df = with_trailing(
        Fleet.tuned(spark, folder).logs(DEVIATION_METRICS), std_stats
    )
    return features_df.selectExpr(*DISKS.identity, *(stat.name for stat in std_stats))


def _std_sql(days: int) -> str:
    minimum, maximum, count, std = (
        sql.trailing_agg(statistic, days)
        for statistic in ("min", "max", "count", "stddev_samp")
    )
    return f"CASE WHEN {minimum} < {maximum} THEN {std} WHEN {count} > 1 THEN 0 END"


_STD_COLUMNS = ", ".join(
    f"{_std_sql(days)} AS {{x}}_std_{days}_days" for days in (3, 5, 7, 15)
)
_STD_COLUMNS += f", {_std_sql(30)} AS {{x}}_std"
TRAILING_STD_SQL = f"SELECT {sql.ID_COLUMNS}, {sql.for_each_metric(_STD_COLUMNS, DEVIATION_METRICS)} FROM {sql.LOGS}"


def absolute_baseline_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deviations from each disk's trailing means: signed for the 3- and 7-day windows, absolute otherwise."""
    features_df = with_trailing(
        Fleet.tuned(spark, folder).logs(DEVIATION_METRICS),
        trailing("mean", DEVIATION_METRICS),
    )
    return with_deviations(
        features_df, DEVIATION_METRICS, unsigned=ABS_DEVIATION_WINDOWS
    ).selectExpr(
        *DISKS.identity,
        *(
            deviation_name(metric, days)
            for metric in DEVIATION_METRICS
            for days in WINDOWS
        ),
    )


_DEVIATIONS = f"""
    abs({{x}} - {sql.trailing_agg("avg", 1)}) AS {{x}}_1_days_diff, {{x}} - {sql.trailing_agg("avg", 3)} AS {{x}}_3_days_diff,
    abs({{x}} - {sql.trailing_agg("avg", 5)}) AS {{x}}_5_days_diff, {{x}} - {sql.trailing_agg("avg", 7)} AS {{x}}_7_days_diff,
    abs({{x}} - {sql.trailing_agg("avg", 15)}) AS {{x}}_15_days_diff,
    abs({{x}} - {sql.trailing_agg("avg", 30)}) AS {{x}}_recent_month_diff"""
ABSOLUTE_BASELINE_DEVIATION_SQL = f"SELECT {sql.ID_COLUMNS}, {sql.for_each_metric(_DEVIATIONS, DEVIATION_METRICS)} FROM {sql.LOGS}"


def anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an unsupervised anomaly score: each reading's largest absolute z-score over its disk's prior 30 days."""
    scored_df = with_anomaly_score(
        Fleet.tuned(spark, folder).logs(DEVIATION_METRICS), DEVIATION_METRICS
    )
    return scored_df.select(*DISKS.identity, "n_usable", "anomaly_score")


_ABS_Z_SCORE = f"abs({{x}} - {sql.trailing_agg('avg', 30)}) / nullif({_std_sql(30)}, 0)"
ANOMALY_SCORE_SQL = f"""
    SELECT {sql.ID_COLUMNS}, list_count(distances)::INT AS n_usable, list_max(distances) AS anomaly_score
    FROM (SELECT {sql.ID_COLUMNS}, [{sql.for_each_metric(_ABS_Z_SCORE, DEVIATION_METRICS)}] AS distances FROM {sql.LOGS})"""


_FEATURE_ARRAYS = (
    f"{array_of(USED_METRICS)} AS metrics",
    *_mean_and_max_exprs(MEAN_METRICS),
    *map(diffs_array, DEVIATION_METRICS),
)
_DIFFS = (
    "["
    + ", ".join(f"{{x}} - {sql.trailing_agg('avg', days)}" for days in WINDOWS)
    + "] AS {x}_diffs"
)
_FEATURE_ARRAYS_SQL = f"""
    [{sql.for_each_metric("{x}", USED_METRICS)}] AS metrics, {_mean_and_max_sql(MEAN_METRICS)},
    {sql.for_each_metric(_DIFFS, DEVIATION_METRICS)}"""


def history_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the boosted model's labelled training table; return it with each feature group as an array."""
    training_df = build_training_table(
        Fleet.tuned(spark, folder), create_scratch_folder(spark, "history-training")
    )
    return training_df.selectExpr(*DISKS.identity, *_FEATURE_ARRAYS, TARGET)


_ARCHIVE_FEATURES = f"(SELECT {sql.ID_COLUMNS}, {_FEATURE_ARRAYS_SQL} FROM {sql.LOGS})"
HISTORY_TRAINING_TABLE_SQL = f"""
    SELECT * EXCLUDE (fault_time, tag, label), label AS get_fault_in_30_days
    FROM {sql.join_all_faults(_ARCHIVE_FEATURES, sql.faults("fault_tags"))}
    WHERE dt BETWEEN DATE '2018-06-01' AND DATE '2018-06-30'"""


def history_scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the scoring table with the same features as training; return each feature group as an array."""
    scoring_df = build_scoring_table(
        Fleet.tuned(spark, folder), create_scratch_folder(spark, "history-scoring")
    )
    return scoring_df.selectExpr(*DISKS.identity, *_FEATURE_ARRAYS)


HISTORY_SCORING_TABLE_SQL = f"""
    SELECT * EXCLUDE test_set FROM (SELECT {sql.ID_COLUMNS}, test_set, {_FEATURE_ARRAYS_SQL} FROM {sql.LOGS_AND_SET_B})
    WHERE test_set = 'b' AND {sql.AUGUST}"""
