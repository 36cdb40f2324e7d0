"""Incrementally update tables with late-arriving rows and new faults, rewriting only the affected date partitions.

Each merge is idempotent and produces the same table as a full rebuild.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spindlecast import settings
from spindlecast.functions.columns import add_columns, aggregate, array_of, listed
from spindlecast.functions.labels import fails_within
from spindlecast.operators.labels import get_first_faults, label_by_first_fault
from spindlecast.operators.ranking import first_per_group
from spindlecast.operators.skew import heavy_key_predicate, lookup_join
from spindlecast.operators.trailing import TrailingStat, distinct_metrics, with_trailing
from spindlecast.panel import DISKS
from spindlecast.smart import COMMON_METRICS
from spindlecast.sources.fleet import DAILY, LOGS, TEST_LOGS
from spindlecast.sources.scratch import materialize
from spindlecast.sources.tables import DatePartitionedTable
from spindlecast.sources.telemetry import union_by_name

# For duplicate readings of a disk and day, the source listed later takes precedence.
SOURCE_PRECEDENCE = (LOGS, TEST_LOGS, DAILY)

# A week of a disk's readings compresses well when co-located, and a task that holds one week still writes few files.
_WEEK = "unix_date(dt) DIV 7 AS _week"

# A late row affects a month of features and a fault affects all of a disk's labels, so those tables are partitioned
# by month. Daily partitions would create more directories without reducing the data rewritten.
_MONTH = "trunc(dt, 'month') AS month"
_LABEL_SCHEMA = "row_id bigint, serial_number string, model int, dt date, fault_time date, label int, month date"


def _get_monthly_table(
    spark: SparkSession, table_path: str, regroup: bool = True
) -> DatePartitionedTable:
    return DatePartitionedTable(spark, table_path, "month", regroup)


def _union_sources(
    sources: Mapping[str, DataFrame], metrics: Sequence[str]
) -> DataFrame:
    if unknown := set(sources) - set(SOURCE_PRECEDENCE):
        raise ValueError(f"no precedence is defined for {sorted(unknown)}")
    return union_by_name(
        readings_df.selectExpr(
            *DISKS.entity_day,
            f"'{name}' AS source_table",
            (
                "file_day"
                if "file_day" in readings_df.columns
                else "date(NULL) AS file_day"
            ),
            DISKS.position,
            *metrics,
        )
        for name, readings_df in sources.items()
    )


def _repartition_by_week_shard(df: DataFrame, sizing_df: DataFrame) -> DataFrame:
    """Repartition `df` by `_week` and `_shard`. Weeks that are large in `sizing_df` are sharded by disk key hash."""
    spark = df.sparkSession
    week_counts = dict(sizing_df.selectExpr(_WEEK).groupBy("_week").count().collect())
    chunk_rows = settings.get_chunk_rows(spark)
    shard_cases = " ".join(
        f"WHEN {week} THEN {math.ceil(n_rows / chunk_rows)}"
        for week, n_rows in week_counts.items()
        if n_rows > chunk_rows
    )
    n_shards = f"CASE _week {shard_cases} ELSE 1 END" if shard_cases else "1"
    sharded_df = df.selectExpr("*", _WEEK).selectExpr(
        "*", f"pmod(hash({listed(DISKS.keys)}), {n_shards}) AS _shard"
    )
    return sharded_df.repartition(
        settings.compute_task_count(spark, sum(week_counts.values())), "_week", "_shard"
    )


def _deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per disk and day. One shuffle serves both the deduplication and the write.

    Skewed disks are first reduced to one row per day so that each fits in a single task.
    """
    source_rank = (
        f"array_position({array_of(map(repr, SOURCE_PRECEDENCE))}, source_table)"
    )
    order_by = [f"{source_rank} DESC", "file_day DESC", "row_id DESC"]
    candidates_df = non_skewed_df = readings_df
    if skew_predicate := heavy_key_predicate(readings_df, DISKS.keys):
        non_skewed_df = readings_df.filter(f"NOT {skew_predicate}")
        candidates_df = non_skewed_df.unionByName(
            first_per_group(
                readings_df.filter(skew_predicate), DISKS.entity_day, order_by
            )
        )
    # Put the date first so that the window's sort order also satisfies the writer.
    dedup_keys = [DISKS.day, *DISKS.keys, "_week", "_shard"]
    return first_per_group(
        _repartition_by_week_shard(candidates_df, non_skewed_df), dedup_keys, order_by
    ).drop("_week", "_shard")


def build_latest_readings(
    sources: Mapping[str, DataFrame],
    table_path: str,
    metrics: Sequence[str] = COMMON_METRICS,
) -> None:
    """Write the last delivered reading per disk and day. `sources` maps names in `SOURCE_PRECEDENCE` to readings."""
    latest_df = _deduplicate_readings(_union_sources(sources, metrics))
    DatePartitionedTable(latest_df.sparkSession, table_path, regroup=False).write(
        latest_df
    )


def merge_latest_readings(
    sources: Mapping[str, DataFrame],
    table_path: str,
    metrics: Sequence[str] = COMMON_METRICS,
) -> DataFrame:
    """Upsert into the latest-readings table and return it. Rows keep their precedence, so merge order is irrelevant."""
    incoming_df = _union_sources(sources, metrics)
    table = DatePartitionedTable(incoming_df.sparkSession, table_path, regroup=False)
    table.merge(
        incoming_df,
        lambda existing_df: _deduplicate_readings(existing_df.unionByName(incoming_df)),
    )
    return table.read(incoming_df.schema)


def _add_trailing_features(
    readings_df: DataFrame, stats: Sequence[TrailingStat], in_chunks: bool = False
) -> DataFrame:
    return with_trailing(readings_df, stats, in_chunks=in_chunks).selectExpr(
        "*", _MONTH
    )


def _get_feature_source_columns(stats: Sequence[TrailingStat]) -> list[str]:
    return [*DISKS.identity, *distinct_metrics(stats)]


def build_trailing_table(
    readings_df: DataFrame, table_path: str, stats: Sequence[TrailingStat]
) -> None:
    """Write each reading's `stats` along with their source metrics, so that a refresh can recompute them.

    The features are several times larger than the metrics, so they are written without another shuffle.
    """
    table = _get_monthly_table(readings_df.sparkSession, table_path, regroup=False)
    table.write(
        _add_trailing_features(
            readings_df.select(*_get_feature_source_columns(stats)),
            stats,
            in_chunks=True,
        )
    )


def _get_affected_date_ranges(df: DataFrame, days: int) -> DataFrame:
    """Return a `_from`/`_to` range per disk and month, covering all dates within `days` of the disk's rows in `df`."""
    ranges_df = df.selectExpr(
        *DISKS.keys,
        f"date_sub(dt, {days}) AS _from",
        f"least(date_add(dt, {days}), DATE '{date.max}') AS _to",
    ).selectExpr(
        "*", "explode(sequence(trunc(_from, 'month'), _to, INTERVAL 1 MONTH)) AS month"
    )
    return aggregate(
        ranges_df, [*DISKS.keys, "month"], {"_from": "min(_from)", "_to": "max(_to)"}
    )


def refresh_trailing_table(
    late_df: DataFrame, table_path: str, stats: Sequence[TrailingStat]
) -> DataFrame:
    """Upsert late readings into the trailing-features table and return the affected rows with their `merge_action`.

    Late rows are 'inserted', and existing rows whose longest window contains a late row are 'refreshed'. Only disks
    with late rows are recomputed, and only within one window length of those rows.
    """
    table = _get_monthly_table(late_df.sparkSession, table_path)
    max_window_days = max(stat.days for stat in stats)
    table.finish_merge()
    late_df = materialize(late_df.select(*_get_feature_source_columns(stats)))
    ranges_df = _get_affected_date_ranges(late_df, max_window_days)
    existing_df = table.read(late_df.selectExpr("*", _MONTH).schema).filter(
        table.is_one_of(table.dates_of(ranges_df))
    )
    in_range_df = lookup_join(
        existing_df, ranges_df, [*DISKS.keys, "month"], "inner"
    ).filter("dt BETWEEN _from AND _to")
    retained_df = in_range_df.join(late_df, DISKS.position, "left_anti").select(
        *late_df.columns
    )

    late_count = TrailingStat("_late", "count", max_window_days)
    combined_df = materialize(
        union_by_name([late_df.selectExpr("*", "1D AS _late"), retained_df])
    )
    recomputed_df = _add_trailing_features(combined_df, [*stats, late_count])
    action_expr = f"CASE WHEN _late IS NOT NULL THEN 'inserted' WHEN {late_count.name} > 0 THEN 'refreshed' END"
    changes_df = add_columns(recomputed_df, {"merge_action": action_expr}).filter(
        "merge_action IS NOT NULL"
    )
    changes_df = materialize(changes_df.drop("_late", late_count.name))
    table.upsert(changes_df.drop("merge_action"), [DISKS.position])
    return changes_df.drop("month")


def build_label_table(
    readings_df: DataFrame, faults_df: DataFrame, table_path: str
) -> None:
    """Write each reading's identifying columns, its disk's earliest `fault_time` and its `label`."""
    labelled_df = label_by_first_fault(readings_df, faults_df).selectExpr(
        *DISKS.identity, "fault_time", "label", _MONTH
    )
    _get_monthly_table(readings_df.sparkSession, table_path).write(labelled_df)


def apply_new_faults(faults_df: DataFrame, table_path: str) -> DataFrame:
    """Relabel the existing rows of disks that now have a first or an earlier fault, and return those rows.

    The result has the new `fault_time` and `label` alongside `old_fault_time` and `old_label`.
    """
    table = _get_monthly_table(faults_df.sparkSession, table_path)
    table.finish_merge()
    existing_df = table.read(_LABEL_SCHEMA)
    old_labels_df = existing_df.withColumnsRenamed(
        {"fault_time": "old_fault_time", "label": "old_label"}
    )
    changes_df = lookup_join(
        old_labels_df, get_first_faults(faults_df), DISKS.keys, "inner"
    ).filter("old_fault_time IS NULL OR fault_time < old_fault_time")
    changes_df = materialize(add_columns(changes_df, {"label": fails_within()}))
    table.upsert(changes_df.select(*existing_df.columns), [DISKS.position])
    return changes_df.select(
        *DISKS.identity, "old_fault_time", "fault_time", "old_label", "label"
    )
