"""Process a feed in micro-batches of complete days, persisting per-disk state between batches.

State is kept in a table that each batch reads and overwrites, rather than in a per-key stateful Python function. A
fleet sends about one row per disk per day, so such a function would run once per row, and a disk stuck in a reporting
loop would send its whole day to one call. A table lets streams reuse the batch operators, including their skew
handling, and stay in the JVM.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spindlecast.functions.columns import listed
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.sources import files
from spindlecast.sources.feed import DailyFeed
from spindlecast.sources.scratch import materialize, temporary_tables
from spindlecast.sources.tables import DatePartitionedTable, SnapshotTable
from spindlecast.sources.telemetry import union_by_name, readings

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class StreamingJob:
    """A handle to a job's streaming `queries`. `table()` reads the output written so far."""

    queries: Sequence[StreamingQuery]
    table: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the job to terminate and return its output table. If one query fails, the others are stopped."""
        try:
            while active_queries := [query for query in self.queries if query.isActive]:
                active_queries[0].awaitTermination(_POLL_INTERVAL_SECONDS)
                if any(query.exception() for query in self.queries):
                    break
        finally:
            self.stop()
        for query in self.queries:
            query.awaitTermination()
        return self.table()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval `every`, or with an `availableNow` trigger if none is given."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class DailyMicroBatch:
    """A micro-batch of daily files. Its output covers the days from `since` to `through`, the latest day seen.

    An out-of-order file changes the history of days that are already published. In that case the batch ignores the
    saved state, rebuilds it from the feed, and reprocesses everything from that file's day onward.
    """

    def __init__(
        self, feed: DailyFeed, state: SnapshotTable, batch_id: int, days: Sequence[date]
    ):
        self._feed = feed
        self._state = state
        self._number = batch_id
        self._days = days
        self._previous = state.latest(before=batch_id)
        last_processed_day = (
            date.fromisoformat(self._previous.note) if self._previous else date.min
        )
        self.since = min(days)
        self.through = max(last_processed_day, *days)
        if self.since <= last_processed_day:
            log.warning(
                "the file of %s came out of order; the days from then on are published again",
                self.since,
            )
            self._previous, self._days = None, [
                day for day in feed.announced_days() if day <= self.through
            ]

    def period(self, first_day: date = date.min) -> Period | None:
        """Return the batch's output period from `first_day` onward, or None if it is empty."""
        return Period(self.since, self.through).overlap(Period(first_day, date.max))

    def readings(self, metrics: Sequence[str], predicate: str) -> DataFrame:
        """Return the readings matching the SQL `predicate`, cast and materialized once for reuse within the batch."""
        df = readings(self._feed.read_days(self._days), metrics).filter(predicate)
        return materialize(df.selectExpr(*DISKS.identity, "file_day", *metrics))

    def with_carried(self, df: DataFrame) -> DataFrame:
        """Union `df` with the state saved by the previous batch, if any."""
        return (
            union_by_name([df, self._previous.read()]).selectExpr(*df.columns)
            if self._previous
            else df
        )

    def carry(self, df: DataFrame) -> DataFrame:
        """Save `df` as the state for the next batch and read it back. Every batch must call this once."""
        return self._state.write(df, self._number, note=str(self.through))


def reading_schema(features: Iterable[str]) -> str:
    """Return the DDL schema for a table of readings with the given feature columns."""
    return "row_id bigint, serial_number string, model int, dt date, " + listed(
        f"{name} double" for name in features
    )


def stream_daily_batches(
    feed: DailyFeed,
    transform_batch: Callable[[DailyMicroBatch], DataFrame | None],
    table: str,
    schema: str,
    work_dir: str,
    days_per_batch: int,
    every: str | None,
) -> StreamingJob:
    """Apply `transform_batch` to each batch of announced days and write the result to `table`, partitioned by date.

    Retries are idempotent: an interrupted batch is replayed from the same state and overwrites its own partitions.
    """
    state = SnapshotTable(feed.spark, files.join(work_dir, "history"))
    output = DatePartitionedTable(feed.spark, table)

    def process_batch(days_df: DataFrame, batch_id: int) -> None:
        batch = DailyMicroBatch(
            feed, state, batch_id, [row.file_day for row in days_df.collect()]
        )
        with temporary_tables():
            if (result_df := transform_batch(batch)) is not None:
                output.replace(result_df, batch.period())

    writer = feed.stream_days(days_per_batch).writeStream.foreachBatch(process_batch)
    return StreamingJob(
        [start(writer, files.join(work_dir, "checkpoint"), every)],
        lambda: output.read(schema),
    )
