"""Evaluate the saved models' ranking quality and compare alert budgets and thresholds."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.labels import split_name
from spindlecast.models.ensemble import BOOSTED, FOREST
from spindlecast.models.growth import roc_auc_by_tree_count
from spindlecast.models.inputs import ChangeInputs
from spindlecast.operators import alert_quality, roc
from spindlecast.operators.alerts import daily_top_k
from spindlecast.operators.drift import distribution_drift
from spindlecast.operators.labels import label_by_first_fault
from spindlecast.operators.profile import estimate_quantiles
from spindlecast.period import Period
from spindlecast.plans import scoring
from spindlecast.plans.first_seen import build_first_seen
from spindlecast.plans.model_selection import select_best_candidate
from spindlecast.queries import sql
from spindlecast.smart import (
    BOOSTED_SCORING,
    BOOSTED_TRAINING,
    FOREST_SCORING,
    FOREST_TRAINING,
    FOREST_VALIDATION,
    LEVEL_METRICS,
    COMMON_METRICS,
)
from spindlecast.sources.fleet import FAULTS, Fleet
from spindlecast.sources.model_store import load_model
from spindlecast.sources.scratch import create_scratch_folder
from spindlecast.sources.tables import create_small_df

MAX_ALERT_BUDGET = 100
THRESHOLD_GRID = {"lowest": 800, "highest": 1000, "out_of": 100_000}
QUANTILES_PER_MILLE = (900, 990, 999)


def _score_archive(
    fleet: Fleet, folder: str, period: Period | None = None
) -> DataFrame:
    return scoring.score_with_forest(
        fleet.logs, load_model(fleet.spark, folder, FOREST), period
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved forest's exact ROC AUC on the training and validation splits."""
    fleet = Fleet.tuned(spark, folder)
    splits = {"train": FOREST_TRAINING, "validation": FOREST_VALIDATION}
    labelled_df = label_by_first_fault(
        _score_archive(fleet, folder, Period.spanning(*splits.values())), fleet.faults()
    )
    auc_df = roc.roc_area(
        labelled_df.selectExpr(f"{split_name(splits)} AS split_name", "label", "pred"),
        ["split_name"],
    )
    all_splits_df = create_small_df(
        spark, [(name,) for name in splits], "split_name string"
    )
    return all_splits_df.join(auc_df, "split_name", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


_SPLIT_SCORES = f"""(
    SELECT *, {sql.SPLIT} AS split_name
    FROM {sql.join_first_fault(sql.forest_scores(sql.LOGS, f"{sql.SPLIT} IS NOT NULL"))})"""
ROC_AUC_SQL = f"""
    SELECT split_name, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc
    FROM (SELECT unnest(['train', 'validation']) AS split_name)
    LEFT JOIN {sql.roc_area(_SPLIT_SCORES, "split_name")} USING (split_name)"""


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the saved forest's ROC AUC by month and disk model over the full archive, to within 0.005."""
    fleet = Fleet.tuned(spark, folder)
    labelled_df = label_by_first_fault(_score_archive(fleet, folder), fleet.faults())
    monthly_df = labelled_df.selectExpr(
        "trunc(dt, 'month') AS month_start", "model", "label", "pred"
    )
    return roc.estimate_roc_area(monthly_df, ["month_start", "model"], tolerance=0.005)


def forest_size_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved forest's validation ROC AUC by tree count and flag the smallest count with the best AUC."""
    fleet = Fleet.tuned(spark, folder)
    forest = load_model(spark, folder, FOREST)
    labelled_df = label_by_first_fault(
        scoring.build_forest_inputs(fleet.logs, forest.inputs, FOREST_VALIDATION),
        fleet.faults(),
    )
    auc_by_tree_count = dict(enumerate(roc_auc_by_tree_count(forest, labelled_df), 1))
    best_n_trees = select_best_candidate(auc_by_tree_count)
    rows = [
        (n_trees, auc, n_trees == best_n_trees)
        for n_trees, auc in auc_by_tree_count.items()
    ]
    return create_small_df(spark, rows, "n_trees int, auc double, is_best boolean")


_STAGED_SCORES = f"""(
    SELECT *, (row_number() OVER so_far)::INT AS n_trees, sum(node_value) OVER so_far / n_trees AS pred
    FROM {sql.tree_values(sql.forest_inputs(sql.with_bounded_lag(sql.LOGS, LEVEL_METRICS, sql.VALIDATION)), "forest")}
    WINDOW so_far AS (PARTITION BY row_id ORDER BY tree_no))"""
FOREST_SIZE_CURVE_SQL = f"""
    SELECT n_trees, auc, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, n_trees) = 1 AS is_best
    FROM {sql.roc_area(sql.join_first_fault(_STAGED_SCORES), "n_trees")}"""


def approx_alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate alert thresholds per disk model at the 90th, 99th and 99.9th percentiles of the validation scores."""
    scores_df = _score_archive(Fleet.tuned(spark, folder), folder, FOREST_VALIDATION)
    quantiles_df = estimate_quantiles(
        scores_df,
        ["pred"],
        ["model"],
        QUANTILES_PER_MILLE,
        out_of=1000,
        rank_error=0.0005,
    )
    return quantiles_df.selectExpr(
        "model", "level AS per_mille", "n_values AS n_scores", "estimate AS threshold"
    )


def _sweep_sql(scores: str, grid: str, alert_condition: str) -> str:
    """Build SQL for the alert metrics at each grid `setting`, alerting on rows that match `alert_condition`."""
    return f"""(
        WITH scored AS MATERIALIZED (
            SELECT *, coalesce(fault_time - dt BETWEEN 0 AND 30, false) AS timely FROM {sql.join_first_fault(scores)}),
        grid AS (SELECT range::INT AS setting FROM {grid}),
        first_alerts AS (
            SELECT setting, {sql.DISK_KEY}, arg_min(timely, dt) AS hit FROM grid JOIN scored ON {alert_condition} GROUP BY ALL),
        counts AS (
            SELECT setting, (SELECT count(DISTINCT ({sql.DISK_KEY})) FROM scored WHERE timely) AS n_due,
                   count(hit) AS n_alerted, count(*) FILTER (hit) AS n_hit
            FROM grid LEFT JOIN first_alerts USING (setting) GROUP BY setting)
        SELECT *, n_hit / nullif(n_alerted, 0) AS alert_precision, n_hit / nullif(n_due, 0) AS recall,
               2 * n_hit / nullif(n_alerted + n_due, 0) AS f1
        FROM counts)"""


def alert_budget_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute disk-level precision, recall and F1 on the validation period for each daily budget up to 100 alerts."""
    fleet = Fleet.tuned(spark, folder)
    return alert_quality.sweep_budgets(
        _score_archive(fleet, folder, FOREST_VALIDATION),
        fleet.faults(),
        MAX_ALERT_BUDGET,
    )


def _ranked_sql(scores: str) -> str:
    rank_expr = f"row_number() OVER (PARTITION BY dt ORDER BY pred DESC, {sql.DISK_KEY}, row_id)"
    return f"(SELECT *, {rank_expr} AS alert_rank FROM {scores})"


_RANKED_SCORES = _ranked_sql(sql.forest_scores(sql.LOGS, sql.VALIDATION))
ALERT_BUDGET_SWEEP_SQL = f"""
    SELECT setting AS k, * EXCLUDE setting
    FROM {_sweep_sql(_RANKED_SCORES, "range(1, 101)", "alert_rank <= setting")}"""


def daily_alert_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute disk-level precision, recall and F1 for the scoring month's daily alerts against the actual faults."""
    fleet = Fleet.tuned(spark, folder)
    forest = load_model(spark, folder, FOREST)
    daily_df = fleet.daily(ChangeInputs(forest.inputs).metrics)
    alerts_df = daily_top_k(
        scoring.score_with_forest_point_in_time(daily_df, forest, FOREST_SCORING)
    )
    return alert_quality.alert_quality(
        alerts_df,
        daily_df.filter(f"dt = file_day AND {FOREST_SCORING.holds()}"),
        fleet.faults(),
    )


_ON_DELIVERY = sql.forest_scores(
    sql.DAILY, f"dt = file_day AND {sql.SEPTEMBER}", dated_by="file_day"
)
DAILY_ALERT_QUALITY_SQL = f"""
    SELECT * EXCLUDE setting FROM {_sweep_sql(_ranked_sql(_ON_DELIVERY), "range(19, 20)", "alert_rank <= setting")}"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the saved boosted model's precision, recall and F1 per threshold, using each disk's first alert."""
    fleet = Fleet.tuned(spark, folder)
    first_seen_df = build_first_seen(fleet, create_scratch_folder(spark, "first-seen"))
    scores_df = scoring.score_test_set_with_boosted_model(
        fleet, load_model(spark, folder, BOOSTED), first_seen_df, BOOSTED_SCORING
    )
    return alert_quality.sweep_thresholds(scores_df, fleet.faults(), **THRESHOLD_GRID)


THRESHOLD_SWEEP_SQL = f"""
    SELECT setting AS grid_no, setting / 100000 AS threshold, * EXCLUDE setting
    FROM {_sweep_sql(sql.SET_B_SCORES, "range(800, 1001)", "pred > setting / 100000")}"""


def alert_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the daily alerts over the full archive and return each fault's alert day count and lead time."""
    fleet = Fleet.tuned(spark, folder)
    return alert_quality.lead_times(
        daily_top_k(_score_archive(fleet, folder)), fleet.faults([FAULTS])
    )


ALERT_LEAD_TIMES_SQL = f"""
    SELECT fault.*, count(DISTINCT dt)::INT AS n_alert_days, min(dt) AS first_alert_dt,
           (fault_time - first_alert_dt)::INT AS lead_days
    FROM (SELECT DISTINCT {sql.DISK_KEY}, fault_time FROM {sql.faults("fault_tags")} WHERE fault_time IS NOT NULL) fault
    LEFT JOIN {sql.top_scores(sql.forest_scores(sql.LOGS))} alert
         ON alert.serial_number = fault.serial_number AND alert.model = fault.model AND fault_time - dt BETWEEN 0 AND 30
    GROUP BY fault.serial_number, fault.model, fault_time"""


def metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each metric's distribution drift between the boosted model's training month and each test set."""
    fleet = Fleet.tuned(spark, folder)
    train_df = fleet.logs(COMMON_METRICS, BOOSTED_TRAINING)
    test_df = fleet.test_logs(COMMON_METRICS, BOOSTED_SCORING)
    return distribution_drift(
        train_df, test_df, COMMON_METRICS, ["model"], ["test_set"]
    )


METRIC_DRIFT_SQL = f"""
    WITH test AS (SELECT test_set, model, true AS is_test, {sql.COMMON_METRIC_COLUMNS} FROM {sql.TEST_LOGS} WHERE {sql.AUGUST}),
    train AS (
        SELECT test_set, model, false AS is_test, {sql.COMMON_METRIC_COLUMNS}
        FROM {sql.LOGS} JOIN (SELECT DISTINCT test_set, model FROM test) USING (model)
        WHERE dt BETWEEN DATE '2018-06-01' AND DATE '2018-06-30'),
    shares AS (
        SELECT *, count(value) FILTER (is_test) OVER up_to / nullif(count(value) FILTER (is_test) OVER cell, 0)
                  - count(value) FILTER (NOT is_test) OVER up_to
                    / nullif(count(value) FILTER (NOT is_test) OVER cell, 0) AS gap
        FROM (FROM test UNION ALL FROM train) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('^smart_.*')))
        WINDOW cell AS (PARTITION BY test_set, model, metric), up_to AS (cell ORDER BY value NULLS LAST))
    SELECT test_set, model, metric,
           count(value) FILTER (NOT is_test) AS n_train, count(value) FILTER (is_test) AS n_test,
           avg((value IS NULL)::INT) FILTER (NOT is_test) AS train_missing,
           avg((value IS NULL)::INT) FILTER (is_test) AS test_missing, max(abs(gap)) AS distance
    FROM shares GROUP BY ALL"""
