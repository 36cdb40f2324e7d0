"""Stateful streaming jobs that track each disk's latest values to compute forest features and daily alerts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spindlecast.models.ensemble import TreeEnsemble
from spindlecast.models.inputs import ChangeInputs
from spindlecast.operators.alerts import as_alerts, daily_top_k
from spindlecast.operators.changes import fill_from_previous
from spindlecast.operators.delivered import (
    select_last_value_rows,
    with_previous_delivered,
)
from spindlecast.plans.scoring import score_with_forest_point_in_time
from spindlecast.smart import ALERTS_PER_DAY, LOOKBACK_DAYS
from spindlecast.sources.feed import DailyFeed
from spindlecast.streaming.batches import (
    DailyMicroBatch,
    StreamingJob,
    stream_daily_batches,
    reading_schema,
)

_ALERT_SCHEMA = "manufacturer string, model int, serial_number string, dt date, alert_rank int, pred double"


def prune_lookback_state(
    readings: DataFrame, metrics: Sequence[str], as_of: date, lookback_days: int
) -> DataFrame:
    """Keep only the `readings` that can still provide a previous value for a day after `as_of`.

    Rows delivered before the lookback window are dropped, which also evicts inactive disks. For dates up to `as_of`,
    only the latest values are kept. Future-dated rows are all kept, since they count among their own day's readings.
    """
    recent_df = readings.filter(f"file_day > DATE '{as_of - timedelta(lookback_days)}'")
    is_past = f"dt <= DATE '{as_of}'"
    return select_last_value_rows(recent_df.filter(is_past), metrics).unionByName(
        recent_df.filter(f"NOT {is_past}")
    )


def _update_lookback_state(
    batch: DailyMicroBatch, metrics: Sequence[str], lookback_days: int
) -> DataFrame:
    lookback_predicate = batch.period().with_lead_in(lookback_days).holds("file_day")
    history_df = batch.with_carried(batch.readings(metrics, lookback_predicate))
    batch.carry(prune_lookback_state(history_df, metrics, batch.through, lookback_days))
    return history_df


def stream_previous_values(
    feed: DailyFeed,
    metrics: Sequence[str],
    table: str,
    work_dir: str,
    lookback_days: int = LOOKBACK_DAYS,
    days_per_batch: int = 1,
    every: str | None = None,
) -> StreamingJob:
    """Write each on-time reading to `table`, with forward-filled values `x` and previous values `x_shift`."""

    def transform_batch(batch: DailyMicroBatch) -> DataFrame | None:
        history_df = _update_lookback_state(batch, metrics, lookback_days)
        if (period := batch.period()) is None:
            return None
        lagged_df = with_previous_delivered(history_df, metrics, period, lookback_days)
        return fill_from_previous(lagged_df, metrics).drop("file_day")

    schema = reading_schema([*metrics, *(f"{name}_shift" for name in metrics)])
    return stream_daily_batches(
        feed, transform_batch, table, schema, work_dir, days_per_batch, every
    )


def stream_top_alerts(
    feed: DailyFeed,
    forest: TreeEnsemble,
    table: str,
    work_dir: str,
    first_day: date,
    k: int = ALERTS_PER_DAY,
    days_per_batch: int = 1,
    every: str | None = None,
) -> StreamingJob:
    """Write each day's `k` highest-risk readings to `table`, starting at `first_day`. Earlier days only build state."""
    metrics = ChangeInputs(forest.inputs).metrics

    def transform_batch(batch: DailyMicroBatch) -> DataFrame | None:
        df = _update_lookback_state(batch, metrics, LOOKBACK_DAYS)
        if (period := batch.period(first_day)) is None:
            return None
        return as_alerts(
            daily_top_k(score_with_forest_point_in_time(df, forest, period), k),
            "alert_rank",
            "pred",
        )

    return stream_daily_batches(
        feed, transform_batch, table, _ALERT_SCHEMA, work_dir, days_per_batch, every
    )
