"""Queries that replay the stored daily deliveries through the streaming jobs and return each job's final output."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.models.ensemble import BOOSTED, FOREST
from spindlecast.panel import DISKS
from spindlecast.plans.first_seen import build_first_seen
from spindlecast.queries import sql
from spindlecast.queries.changes import VALUE_AND_LAG_COLUMNS
from spindlecast.queries.trailing import diffs_array, means_array_expr
from spindlecast.smart import (
    DEVIATION_METRICS,
    FEED_METRICS,
    FOREST_SCORING,
    LEVEL_METRICS,
    MEAN_METRICS,
    SAVED_MODEL_THRESHOLD,
    WINDOWS,
)
from spindlecast.sources import files
from spindlecast.sources.feed import DailyFeed
from spindlecast.sources.fleet import DAILY, Fleet
from spindlecast.sources.model_store import load_model
from spindlecast.sources.scratch import create_scratch_folder
from spindlecast.streaming import ingest, lookback, trailing

# A live stream processes each day on arrival. A replay has weeks of backlog and catches up faster with larger batches.
REPLAY_DAYS_PER_BATCH = 21


def _prepare_replay(spark: SparkSession, folder: str) -> tuple[DailyFeed, str, str]:
    """Return a feed preloaded with all stored deliveries, the job's output table path and its working directory."""
    replay_dir = create_scratch_folder(spark, "replay")
    deliveries_df = Fleet.tuned(spark, folder).table(DAILY)
    feed = DailyFeed(spark, files.join(replay_dir, "feed"), deliveries_df.schema)
    feed.deliver(deliveries_df)
    return feed, files.join(replay_dir, "table"), files.join(replay_dir, "work")


def _get_files_per_batch(spark: SparkSession) -> int:
    """Return the files per micro-batch: one per day of a replay batch, or more if needed to keep every core busy."""
    return max(REPLAY_DAYS_PER_BATCH, 2 * spark.sparkContext.defaultParallelism)


def stream_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each delivered reading exactly once into a typed table, recording how many days late it arrived."""
    feed, table_path, work_dir = _prepare_replay(spark, folder)
    ingested_df = ingest.ingest_feed(
        feed,
        table_path,
        f"{table_path}_quarantine",
        work_dir,
        _get_files_per_batch(spark),
    ).finish()
    key_columns = ("row_id", "file_day", "serial_number", "manufacturer", "model", "dt")
    return ingested_df.selectExpr(*key_columns, "days_late", *FEED_METRICS)


STREAM_DAILY_INGEST_SQL = f"""
    SELECT row_id, file_day, serial_number, manufacturer, model, dt, (file_day - dt)::INT AS days_late,
           {sql.for_each_metric("{x}", FEED_METRICS)}
    FROM {sql.DAILY}"""


def stream_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming disk registry, with each disk's first-seen date, last-seen date and row count."""
    return ingest.maintain_disk_registry(
        *_prepare_replay(spark, folder), _get_files_per_batch(spark)
    ).finish()


STREAM_FIRST_SEEN_SQL = f"""
    SELECT {sql.DISK_KEY}, min(dt) AS first_time, max(dt) AS last_time, min(file_day) AS first_file_day, count(*) AS n_rows
    FROM {sql.DAILY} GROUP BY ALL"""


def stream_lookback_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each on-time reading with forward-filled and lagged values from the last 21 days of files."""
    feed, table_path, work_dir = _prepare_replay(spark, folder)
    job = lookback.stream_previous_values(
        feed, LEVEL_METRICS, table_path, work_dir, days_per_batch=REPLAY_DAYS_PER_BATCH
    )
    return job.finish().selectExpr(*DISKS.identity, *VALUE_AND_LAG_COLUMNS)


STREAM_LOOKBACK_STATE_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric(sql.FORWARD_FILLED + " AS {x}, {x}_shift", LEVEL_METRICS)}
    FROM {sql.with_bounded_lag(sql.DAILY, LEVEL_METRICS, "dt = file_day", dated_by="file_day")}"""


def stream_daily_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Score readings with the saved forest and publish each day's top 19 as that day's file is processed."""
    forest = load_model(spark, folder, FOREST)
    feed, table_path, work_dir = _prepare_replay(spark, folder)
    job = lookback.stream_top_alerts(
        feed,
        forest,
        table_path,
        work_dir,
        FOREST_SCORING.start,
        days_per_batch=REPLAY_DAYS_PER_BATCH,
    )
    return job.finish()


_ON_TIME_SINCE_SEPTEMBER = "dt = file_day AND dt >= DATE '2018-09-01'"
STREAM_DAILY_ALERTS_SQL = f"""
    SELECT 'A' AS manufacturer, model, serial_number, dt, alert_rank, pred
    FROM {sql.top_scores(sql.forest_scores(sql.DAILY, _ON_TIME_SINCE_SEPTEMBER, dated_by="file_day"))}"""


def stream_trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each on-time reading's trailing means and deviations, using only data delivered by its date."""
    feed, table_path, work_dir = _prepare_replay(spark, folder)
    job = trailing.stream_trailing_means(
        feed,
        DEVIATION_METRICS,
        table_path,
        work_dir,
        days_per_batch=REPLAY_DAYS_PER_BATCH,
    )
    array_exprs = (
        expr
        for metric in DEVIATION_METRICS
        for expr in (means_array_expr(metric), diffs_array(metric))
    )
    return job.finish().selectExpr(*DISKS.identity, *array_exprs)


_MEANS = ", ".join(f"{{x}}_mean_{days}_days" for days in WINDOWS)
_DIFFS = ", ".join(f"{{x}} - {{x}}_mean_{days}_days" for days in WINDOWS)
STREAM_TRAILING_STATS_SQL = f"""
    SELECT {sql.ID_COLUMNS}, {sql.for_each_metric("[" + _MEANS + "] AS {x}_means, [" + _DIFFS + "] AS {x}_diffs", DEVIATION_METRICS)}
    FROM {sql.point_in_time_means(DEVIATION_METRICS)}"""


def stream_first_crossing(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per disk, as soon as an incoming reading scores above the saved boosted model's threshold."""
    boosted_model = load_model(spark, folder, BOOSTED)
    first_seen = build_first_seen(
        Fleet.tuned(spark, folder), create_scratch_folder(spark, "first-seen")
    )
    feed, table_path, work_dir = _prepare_replay(spark, folder)
    job = trailing.stream_threshold_alerts(
        feed,
        boosted_model,
        first_seen,
        table_path,
        work_dir,
        FOREST_SCORING.start,
        SAVED_MODEL_THRESHOLD,
        days_per_batch=REPLAY_DAYS_PER_BATCH,
    )
    return job.finish()


STREAM_FIRST_CROSSING_SQL = sql.first_threshold_crossings(
    sql.boosted_scores(
        sql.point_in_time_means(MEAN_METRICS),
        f"model = 2 AND {_ON_TIME_SINCE_SEPTEMBER}",
    )
)
