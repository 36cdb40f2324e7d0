"""Scores and alerts from the saved models."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.models.ensemble import BOOSTED, FOREST
from spindlecast.operators.alerts import (
    daily_top_k,
    daily_top_new_disks,
    aggregate_into_tickets,
)
from spindlecast.operators.ranking import with_blended_score
from spindlecast.plans import alerting, scoring
from spindlecast.plans.first_seen import build_first_seen
from spindlecast.queries import sql
from spindlecast.smart import (
    FOREST_SCORING,
    FOREST_VALIDATION,
    LEVEL_METRICS,
    MEAN_METRICS,
    SAVED_MODEL_THRESHOLD,
)
from spindlecast.sources.fleet import CSV_LINES, Fleet
from spindlecast.sources.model_store import load_model
from spindlecast.sources.scratch import materialize, create_scratch_folder

_SEPTEMBER_SCORES = sql.forest_scores(sql.DAILY, sql.SEPTEMBER)


def _score_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_with_forest(
        Fleet.tuned(spark, folder).daily,
        load_model(spark, folder, FOREST),
        FOREST_SCORING,
    )


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the saved forest's risk score for every reading in the archive."""
    forest = load_model(spark, folder, FOREST)
    return scoring.store_archive_scores(
        Fleet.tuned(spark, folder), forest, create_scratch_folder(spark, "scores")
    )


SCORE_ROWS_SQL = f"FROM {sql.forest_scores(sql.LOGS)}"


def daily_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the top 19 readings of each daily file by the saved forest's point-in-time risk score."""
    forest = load_model(spark, folder, FOREST)
    return alerting.raise_daily_alerts(
        Fleet.tuned(spark, folder), forest, create_scratch_folder(spark, "alerts")
    )


DAILY_ALERTS_SQL = f"""
    SELECT 'A' AS manufacturer, model, serial_number, dt, alert_rank, pred
    FROM {sql.top_scores(sql.forest_scores(sql.DAILY, f"dt = file_day AND {sql.SEPTEMBER}", dated_by="file_day"))}"""


def daily_alerts_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Generate daily alerts directly from raw CSV files, reading only the columns the saved forest needs."""
    lines = Fleet.tuned(spark, folder).table(CSV_LINES)
    forest = load_model(spark, folder, FOREST)
    alerts_path = create_scratch_folder(spark, "alerts")
    rejects_path = create_scratch_folder(spark, "refused")
    return alerting.raise_daily_alerts_from_lines(
        lines, forest, alerts_path, rejects_path
    )


_CSV_READINGS = f"""(
    SELECT line_id AS row_id, {sql.DISK_KEY}, dt, {sql.for_each_metric("metrics[list_position(wanted, '{x}')] AS {x}", LEVEL_METRICS)},
           {sql.day("regexp_extract(file_name, '(?s)^smart_([0-9]{8}).*[.]csv$', 1)")} AS file_day
    FROM {sql.PROJECTED_LINES})"""
DAILY_ALERTS_FROM_CSV_SQL = f"""
    WITH csv_readings AS MATERIALIZED {_CSV_READINGS}
    SELECT 'A' AS manufacturer, model, serial_number, dt, alert_rank, row_id AS line_id, pred
    FROM {sql.top_scores(sql.forest_scores("csv_readings", "dt = file_day", dated_by="file_day"))}"""


def daily_alerts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute and store a month's daily alerts, including late-arriving rows."""
    forest = load_model(spark, folder, FOREST)
    return alerting.backfill_daily_alerts(
        Fleet.tuned(spark, folder), forest, create_scratch_folder(spark, "alerts")
    )


DAILY_ALERTS_BACKFILL_SQL = f"""
    SELECT 'A' AS manufacturer, model, serial_number, dt, alert_rank, row_id, pred
    FROM {sql.top_scores(_SEPTEMBER_SCORES)}"""


def segment_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top-k alerts per disk model, so one model's high scores cannot displace another's alerts."""
    alerts = daily_top_k(_score_daily_feed(spark, folder), per=["model"])
    return alerts.select("dt", "model", "alert_rank", "serial_number", "row_id", "pred")


SEGMENT_TOP_K_SQL = f"""
    SELECT dt, model, alert_rank, serial_number, row_id, pred
    FROM {sql.top_scores(_SEPTEMBER_SCORES, per="dt, model")}"""


def first_alert_per_disk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a month of recurring daily alerts into one ticket per disk."""
    return aggregate_into_tickets(daily_top_k(_score_daily_feed(spark, folder)))


FIRST_ALERT_PER_DISK_SQL = f"""
    SELECT {sql.DISK_KEY}, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt)::INT AS n_days,
           first(pred ORDER BY dt, pred DESC) AS pred, max(pred) AS max_pred
    FROM {sql.top_scores(_SEPTEMBER_SCORES)} GROUP BY {sql.DISK_KEY}"""


def daily_top_k_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top-k alerts among disks with no previous alert."""
    return daily_top_new_disks(_score_daily_feed(spark, folder), FOREST_SCORING)


DAILY_TOP_K_WITHOUT_REPEATS_SQL = f"""
    WITH RECURSIVE candidates AS MATERIALIZED (
        SELECT dt, list(struct_pack(serial_number, model, pred, id := model || '_' || serial_number)
                        ORDER BY pred DESC, {sql.DISK_KEY}) AS ranked
        FROM (SELECT {sql.DISK_KEY}, dt, max(pred) AS pred FROM {_SEPTEMBER_SCORES} GROUP BY ALL) GROUP BY dt),
    days AS (
        SELECT DATE '2018-08-31' AS day, (SELECT any_value(ranked) FROM candidates)[:0] AS picked,
               []::VARCHAR[] AS alerted
        UNION ALL
        SELECT day, picked, alerted || coalesce(list_transform(picked, lambda disk: disk.id), [])
        FROM (
            SELECT day + 1 AS day, alerted,
                   list_filter(ranked, lambda disk: NOT list_contains(alerted, disk.id))[:19] AS picked
            FROM days LEFT JOIN candidates ON dt = day + 1 WHERE day < DATE '2018-09-30'))
    SELECT day AS dt, alert_rank, disk.serial_number, disk.model, disk.pred
    FROM (SELECT day, generate_subscripts(picked, 1)::INT AS alert_rank, unnest(picked) AS disk FROM days)"""


def saved_model_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the first day each disk's score from the saved boosted model exceeds the threshold."""
    fleet = Fleet.tuned(spark, folder)
    boosted = load_model(spark, folder, BOOSTED)
    first_seen = build_first_seen(fleet, create_scratch_folder(spark, "first-seen"))
    return alerting.raise_threshold_alerts(
        fleet,
        boosted,
        first_seen,
        create_scratch_folder(spark, "alerts"),
        SAVED_MODEL_THRESHOLD,
    )


SAVED_MODEL_THRESHOLD_ALERTS_SQL = sql.first_threshold_crossings(sql.SET_B_SCORES)


def blend_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return both saved models' scores for the validation period and the mean of their daily percentile ranks."""
    fleet = Fleet.tuned(spark, folder)
    period = FOREST_VALIDATION
    first_seen = build_first_seen(fleet, create_scratch_folder(spark, "first-seen"))
    forest = load_model(spark, folder, FOREST)
    boosted = load_model(spark, folder, BOOSTED)
    scored_df = scoring.score_archive_with_both_models(
        fleet, forest, boosted, first_seen, period
    )
    return with_blended_score(
        materialize(scored_df), {"forest_pred": 1, "boosted_pred": 1}
    )


BLEND_SCORES_SQL = f"""
    SELECT *, (percent_rank() OVER (PARTITION BY dt ORDER BY forest_pred)
               + percent_rank() OVER (PARTITION BY dt ORDER BY boosted_pred)) / 2 AS blend
    FROM (SELECT {sql.ID_COLUMNS}, pred AS forest_pred FROM {sql.forest_scores(sql.LOGS, sql.VALIDATION)})
    JOIN (
        SELECT row_id, pred AS boosted_pred
        FROM {sql.boosted_scores(sql.with_trailing_means(sql.LOGS, MEAN_METRICS), sql.VALIDATION)}
    ) USING (row_id)"""
