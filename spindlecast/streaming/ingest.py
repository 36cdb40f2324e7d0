"""Streaming jobs that can process files in any order: feed ingestion and disk registry maintenance."""

from pyspark.sql import DataFrame

from spindlecast.functions.columns import aggregate
from spindlecast.panel import DISKS
from spindlecast.sources import files
from spindlecast.sources.feed import DailyFeed
from spindlecast.sources.scratch import materialize, temporary_tables
from spindlecast.sources.tables import (
    DatePartitionedTable,
    PublishedTable,
    create_small_df,
)
from spindlecast.sources.telemetry import parse_date_sql, readings
from spindlecast.streaming.batches import StreamingJob, start

FILES_PER_BATCH = 1000


def get_valid_rows(telemetry: DataFrame) -> DataFrame:
    """Return valid readings with a `days_late` column, which is negative for rows dated after their `file_day`."""
    return readings(telemetry).selectExpr("*", "datediff(file_day, dt) AS days_late")


def get_rejected_rows(telemetry: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and a rejection `reason` column."""
    reason_expr = f"""
        CASE WHEN serial_number IS NULL THEN 'no_serial_number'
             WHEN model IS NULL THEN 'no_model'
             WHEN {parse_date_sql(telemetry)} IS NULL THEN 'bad_day' END"""
    return telemetry.selectExpr("*", f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )


def ingest_feed(
    feed: DailyFeed,
    table: str,
    quarantine_path: str,
    work_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingJob:
    """Append valid readings to `table`, partitioned by date, and rejected rows to `quarantine_path`.

    Each output is a file sink, whose commit log guarantees exactly-once writes. No watermark is used, because rows
    are stored however late they arrive.
    """
    source_df = feed.stream_rows(files_per_batch)
    valid_df = get_valid_rows(source_df)
    rejected_df = get_rejected_rows(source_df)
    writer = (
        valid_df.hint("rebalance", "dt")
        .writeStream.partitionBy("dt")
        .format("parquet")
        .option("path", table)
    )
    quarantine_writer = rejected_df.writeStream.format("parquet").option(
        "path", quarantine_path
    )
    queries = [
        start(writer, files.join(work_dir, "checkpoint"), every),
        start(quarantine_writer, files.join(work_dir, "quarantine_checkpoint"), every),
    ]
    return StreamingJob(
        queries, lambda: DatePartitionedTable(feed.spark, table).read(valid_df.schema)
    )


def maintain_disk_registry(
    feed: DailyFeed,
    registry_path: str,
    work_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingJob:
    """Maintain a `PublishedTable` of each disk's first and last reading date, first delivery date and row count.

    The statistics come from a streaming aggregation with one small state row per disk. Each micro-batch upserts the
    changed disks to produce the next version of the registry.
    """
    table = PublishedTable(feed.spark, registry_path)
    aggs = {
        "first_time": "min(dt)",
        "last_time": "max(dt)",
        "first_file_day": "min(file_day)",
        "n_rows": "count(*)",
    }
    disks = aggregate(readings(feed.stream_rows(files_per_batch), ()), DISKS.keys, aggs)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            merged_df = updates_df = materialize(batch_df)
            if table.exists():
                merged_df = (
                    table.read()
                    .join(updates_df, list(DISKS.keys), "left_anti")
                    .unionByName(updates_df)
                )
            table.write(merged_df.hint("rebalance"), batch_id)

    query = start(
        disks.writeStream.outputMode("update").foreachBatch(upsert),
        files.join(work_dir, "checkpoint"),
        every,
    )
    return StreamingJob(
        [query],
        lambda: (
            table.read()
            if table.exists()
            else create_small_df(feed.spark, [], disks.schema)
        ),
    )
