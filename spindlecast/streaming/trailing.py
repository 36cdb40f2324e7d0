"""Stateful streams over per-disk daily totals that produce the boosted model's features and threshold alerts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spindlecast.functions.columns import listed
from spindlecast.models.ensemble import TreeEnsemble
from spindlecast.models.inputs import HistoryInputs, UnknownInputError
from spindlecast.operators.alerts import as_alerts, first_crossings
from spindlecast.operators.delivered import delivered_totals, with_delivered_means
from spindlecast.operators.disks import with_age
from spindlecast.operators.trailing import (
    TrailingStat,
    deviation_name,
    distinct_metrics,
    trailing,
    with_deviations,
)
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.plans.scoring import score_with_precomputed_age
from spindlecast.smart import THRESHOLD_MODELS, WINDOWS
from spindlecast.sources.feed import DailyFeed
from spindlecast.sources.tables import DatePartitionedTable
from spindlecast.streaming.batches import (
    DailyMicroBatch,
    StreamingJob,
    stream_daily_batches,
    reading_schema,
)

_ALERT_SCHEMA = (
    "manufacturer string, model int, serial_number string, dt date, pred double"
)


def _update_daily_totals(
    batch: DailyMicroBatch,
    metrics: Sequence[str],
    means: Sequence[TrailingStat],
    predicate: str = "true",
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's readings matching `predicate` and the updated daily totals state.

    Readings and totals older than the batch's longest trailing window are dropped.
    """
    retention_filter = (
        f"dt >= DATE '{batch.since - timedelta(max(mean.days for mean in means))}'"
    )
    readings = batch.readings(metrics, f"{retention_filter} AND {predicate}")
    return readings, batch.carry(
        batch.with_carried(delivered_totals(readings, distinct_metrics(means))).filter(
            retention_filter
        )
    )


def _filter_on_time(readings: DataFrame, period: Period) -> DataFrame:
    return readings.filter(f"dt = file_day AND {period.holds('file_day')}").drop(
        "file_day"
    )


def stream_trailing_means(
    feed: DailyFeed,
    metrics: Sequence[str],
    table: str,
    work_dir: str,
    windows: Sequence[int] = WINDOWS,
    days_per_batch: int = 1,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Write on-time readings with their trailing means and deviations to `table`, partitioned by date.

    The means only include data delivered by the reading's date. Late-arriving rows count from their delivery date
    onward and do not change earlier output.
    """
    means = trailing("mean", metrics, windows)

    def process_batch(batch: DailyMicroBatch) -> DataFrame | None:
        readings, totals = _update_daily_totals(batch, metrics, means)
        if (period := batch.period()) is None:
            return None
        features = with_delivered_means(
            _filter_on_time(readings, period), totals, means, period
        )
        return with_deviations(features, metrics, windows)

    deviation_columns = (deviation_name(mean.metric, mean.days) for mean in means)
    schema = reading_schema(
        [*metrics, *(mean.name for mean in means), *deviation_columns]
    )
    return stream_daily_batches(
        feed, process_batch, table, schema, work_dir, days_per_batch, trigger_interval
    )


def stream_threshold_alerts(
    feed: DailyFeed,
    ensemble: TreeEnsemble,
    first_seen: DataFrame,
    table: str,
    work_dir: str,
    start_date: date,
    threshold: float,
    disk_models: Sequence[int] = THRESHOLD_MODELS,
    days_per_batch: int = 1,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Write an alert to `table` the first day a disk scores above `threshold`, on or after `start_date`.

    Alerts are deduplicated against the table's earlier partitions, so a disk alerts at most once, even across restarts.
    """
    inputs = HistoryInputs(ensemble.inputs)
    alerts_table = DatePartitionedTable(feed.spark, table)
    if not inputs.trailing or any(stat.statistic != "mean" for stat in inputs.trailing):
        raise UnknownInputError(
            "the stream serves models whose history consists of trailing means"
        )

    def process_batch(batch: DailyMicroBatch) -> DataFrame | None:
        readings, totals = _update_daily_totals(
            batch, inputs.metrics, inputs.trailing, f"model IN ({listed(disk_models)})"
        )
        if (period := batch.period(start_date)) is None:
            return None
        # Add the age first to avoid shuffling or sorting rows after the mean columns are added.
        readings_with_age = with_age(_filter_on_time(readings, period), first_seen)
        features = with_delivered_means(
            readings_with_age, totals, inputs.trailing, period
        )
        crossings = first_crossings(
            score_with_precomputed_age(features, ensemble), threshold
        )
        previous_alerts = alerts_table.read(_ALERT_SCHEMA).filter(
            f"dt < DATE '{period.start}'"
        )
        return as_alerts(
            crossings.join(previous_alerts, list(DISKS.keys), "left_anti"), "pred"
        )

    return stream_daily_batches(
        feed,
        process_batch,
        table,
        _ALERT_SCHEMA,
        work_dir,
        days_per_batch,
        trigger_interval,
    )
