"""Spark session settings for partitioning and performance tuning. None of them affects results."""

import math
import re

from pyspark.sql import SparkSession

SKEW_THRESHOLD_ROWS_CONF = "spark.spindlecast.heavyKeyRows"
CHUNK_ROWS_CONF = "spark.spindlecast.chunkRows"

_MIN_ROWS_PER_TASK = 5_000

_WIDE_TABLE_DEFAULTS = {
    # Whole-stage code generation puts all columns of an operator into one method. For telemetry that method exceeds
    # the JVM's 8000-byte JIT compilation limit, making a plain scan ten times slower. With these limits narrow
    # operators are still fused, and wide ones get generated code that is split into small methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "20",
    # Readings compress to a few bytes each, so windowing even a partition of Spark's 1 MB minimum takes seconds.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def tune_for_wide_tables(spark: SparkSession) -> None:
    """Apply config defaults for wide tables without overriding values already set on the session."""
    for key, value in _WIDE_TABLE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the approximate row count at which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_ROWS_CONF, "20000"))


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the chunk size, in rows, for splitting a skewed key's time series or a long sequence of scores."""
    return int(spark.conf.get(CHUNK_ROWS_CONF, "250000"))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that limits each task to one chunk of `n_rows` and uses every core given enough rows.

    Spark sizes tasks by shuffle bytes, which underestimates the work when a step makes its rows many times larger.
    """
    n_usable_cores = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, n_usable_cores, math.ceil(n_rows / get_chunk_rows(spark)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return Spark's auto-broadcast join threshold in bytes. A negative value means broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
