"""Disk-level operators: first-seen dates, reporting coverage and metric aggregates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spindlecast.functions.columns import add_columns, aggregate, listed
from spindlecast.functions.metrics import sample_std
from spindlecast.operators.ranking import first_per_group, top_per_group
from spindlecast.operators.skew import lookup_join
from spindlecast.panel import DISKS, Panel
from spindlecast.period import Period
from spindlecast.smart import LOOKBACK_DAYS, MONTH_DAYS
from spindlecast.sources.scratch import materialize

_AGGREGATES = {
    "count": "count({})".format,
    "mean": "avg({})".format,
    "min": "min({})".format,
    "max": "max({})".format,
    "sum": "sum({})".format,
    "std": sample_std,
}

# A sketch of 2^14 hashes is exact up to that cardinality and has a standard error of 0.8% above it.
_SKETCH_BITS = 14

# A high-volume day produces sketches from many tasks, so pre-merge them into this many shards.
_SKETCH_SHARDS = 32


def with_unique_id(df: DataFrame, panel: Panel = DISKS) -> DataFrame:
    """Add `unique_id`, the concatenated key columns, for consumers that cannot handle a composite key."""
    return add_columns(
        df,
        {
            "unique_id": f"concat_ws('_', {listed(f'string({key})' for key in panel.keys)})"
        },
    )


def distinct_disks(df: DataFrame, panel: Panel = DISKS) -> DataFrame:
    return df.select(*panel.keys).distinct()


def filter_to_active_disks(
    history_df: DataFrame, active_df: DataFrame, panel: Panel = DISKS
) -> DataFrame:
    """Return the rows of `history_df` whose disk appears in `active_df`."""
    return lookup_join(
        history_df,
        materialize(distinct_disks(active_df, panel)),
        panel.keys,
        "left_semi",
        panel.position,
    )


def first_seen(df: DataFrame, panel: Panel = DISKS) -> DataFrame:
    """Return one row per disk with `first_time`, the date of its earliest reading."""
    return aggregate(df, panel.keys, {"first_time": f"min({panel.day})"})


def merge_first_seen(
    existing_df: DataFrame, new_df: DataFrame, panel: Panel = DISKS
) -> DataFrame:
    """Upsert a `first_seen` table from new readings. `merge_action` records the outcome for each disk."""
    combined_df = existing_df.selectExpr(
        *panel.keys, "first_time AS known"
    ).unionByName(
        new_df.selectExpr(*panel.keys, f"{panel.day} AS seen"), allowMissingColumns=True
    )
    return aggregate(
        combined_df, panel.keys, {"known": "min(known)", "seen": "min(seen)"}
    ).selectExpr(
        *panel.keys,
        "least(known, seen) AS first_time",
        "CASE WHEN known IS NULL THEN 'inserted' WHEN seen < known THEN 'moved_earlier' ELSE 'unchanged' END"
        " AS merge_action",
    )


def with_age(
    df: DataFrame, first_seen_df: DataFrame, panel: Panel = DISKS
) -> DataFrame:
    """Add `first_time` from a stored `first_seen` table and the age in days as `time_to_first`; null if unknown."""
    joined_df = lookup_join(
        df,
        first_seen_df.select(*panel.keys, "first_time"),
        panel.keys,
        spread_by=panel.position,
    )
    return joined_df.selectExpr(
        "*", f"datediff({panel.day}, first_time) AS time_to_first"
    )


def get_earliest_rows(df: DataFrame, panel: Panel = DISKS) -> DataFrame:
    """Return the earliest reading for each disk, with all columns."""
    return first_per_group(df, panel.keys, panel.order)


def get_latest_rows(df: DataFrame, n: int, panel: Panel = DISKS) -> DataFrame:
    """Return the latest `n` readings for each disk; `recency` is 1 for the most recent."""
    return top_per_group(
        df, panel.keys, [f"{name} DESC" for name in panel.order], n, "recency"
    )


def metric_stats(
    df: DataFrame,
    metrics: Sequence[str],
    statistics: Sequence[str],
    panel: Panel = DISKS,
) -> DataFrame:
    """Compute `<metric>_<statistic>` columns per disk. Supports count, mean, min, max, sum and std."""
    if unknown := set(statistics) - set(_AGGREGATES):
        raise ValueError(
            f"unknown statistics {sorted(unknown)}; choose from {listed(_AGGREGATES)}"
        )
    return aggregate(
        df,
        panel.keys,
        {f"{x}_{stat}": _AGGREGATES[stat](x) for x in metrics for stat in statistics},
    )


def day_with_history(
    df: DataFrame,
    day: date,
    metrics: Sequence[str],
    statistics: Sequence[str],
    lookback_days: int = MONTH_DAYS,
    panel: Panel = DISKS,
) -> DataFrame:
    """Join the readings for `day` to their disk's `metric_stats` over the preceding `lookback_days`.

    The statistics are null for disks without history. For a single day this is cheaper than a window function, because
    the history is reduced to one row per disk before the shuffle.
    """
    history_df = df.filter(
        Period(day - timedelta(lookback_days), day - timedelta(1)).holds(panel.day)
    )
    stats_df = materialize(metric_stats(history_df, metrics, statistics, panel))
    return lookup_join(
        df.filter(Period(day, day).holds(panel.day)),
        stats_df,
        panel.keys,
        spread_by=panel.position,
    )


def history_coverage(
    scoring_df: DataFrame, history_df: DataFrame, panel: Panel = DISKS
) -> DataFrame:
    """Return one row per disk in `scoring_df` with its distinct day count and latest date in `history_df`."""
    disk_days_df = history_df.select(*panel.entity_day).distinct()
    coverage_df = aggregate(
        disk_days_df,
        panel.keys,
        {"history_days": "count(*)", "last_history_dt": f"max({panel.day})"},
    )
    return (
        distinct_disks(scoring_df, panel)
        .join(coverage_df, list(panel.keys), "left")
        .fillna(0, ["history_days"])
    )


def summarize_disks(
    df: DataFrame, metrics: Sequence[str], panel: Panel = DISKS
) -> DataFrame:
    """Return one row per disk with its row count, distinct day count, date range and all `metric_stats`.

    Counting distinct days alongside the metric aggregates would shuffle their buffers once per disk and day. Instead,
    days are counted separately using 64-day bitmaps, which are partially aggregated before the shuffle.
    """
    epoch_day = f"unix_date({panel.day})"
    bitmaps_df = aggregate(
        df.selectExpr(*panel.entity_day, f"shiftright({epoch_day}, 6) AS _word"),
        [*panel.keys, "_word"],
        {
            "n_rows": "count(*)",
            "days": f"bit_or(shiftleft(1L, {epoch_day} & 63))",
            "first_dt": f"min({panel.day})",
            "last_dt": f"max({panel.day})",
        },
    )
    reporting_df = aggregate(
        bitmaps_df,
        panel.keys,
        {
            "n_rows": "sum(n_rows)",
            "n_days": "sum(bit_count(days))",
            "first_dt": "min(first_dt)",
            "last_dt": "max(last_dt)",
        },
    )
    return reporting_df.join(
        metric_stats(df, metrics, list(_AGGREGATES), panel), list(panel.keys)
    )


def find_reporting_gaps(
    df: DataFrame, lookback_days: int = LOOKBACK_DAYS, panel: Panel = DISKS
) -> DataFrame:
    """Return one row per gap in a disk's reporting days. `exceeds_lookback` flags gaps longer than the lookback."""
    next_day_expr = f"lead({panel.day}) OVER (PARTITION BY {listed(panel.keys)} ORDER BY {panel.day})"
    return (
        df.select(*panel.entity_day)
        .distinct()
        .selectExpr(
            *panel.keys, f"{panel.day} AS last_dt", f"{next_day_expr} AS next_dt"
        )
        .filter("datediff(next_dt, last_dt) > 1")
        .selectExpr(
            "*",
            "datediff(next_dt, last_dt) - 1 AS missing_days",
            f"datediff(next_dt, last_dt) > {lookback_days} AS exceeds_lookback",
        )
    )


def fleet_size(df: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Estimate distinct disk counts per day and disk model, both for that day and over the lookback window.

    Each day is aggregated into a fixed-size theta sketch and the sketches are unioned over the lookback, so raw readings
    are never shuffled. A sketch keeps the smallest hashes of its input, regardless of row order and duplicates.
    """
    shards_df = aggregate(
        df.selectExpr("*", f"spark_partition_id() % {_SKETCH_SHARDS} AS _shard"),
        ["dt", "model", "_shard"],
        {
            "n_rows": "count(*)",
            "disks": f"theta_sketch_agg(xxhash64(serial_number), {_SKETCH_BITS})",
        },
    )
    sketch_union_expr = f"theta_union_agg(disks, {_SKETCH_BITS})"
    daily_df = aggregate(
        shards_df,
        ["dt", "model"],
        {"n_rows": "sum(n_rows)", "disks": sketch_union_expr},
    )
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {lookback_days})) AS age"
    )
    return aggregate(
        add_columns(exploded_df, {"dt": "date_add(dt, age)"}),
        ["dt", "model"],
        {
            "n_rows": "sum(if(age = 0, n_rows, NULL))",
            "disks_today": "max(if(age = 0, theta_sketch_estimate(disks), NULL))",
            "disks_in_lookback": f"theta_sketch_estimate({sketch_union_expr})",
        },
    ).filter("n_rows IS NOT NULL")
