"""Join readings to fault records, assign labels and filter out ambiguous negatives.

`faults_df` contains the disk key, `fault_time` (a date) and `tag`. A disk may have multiple records, including duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spindlecast.functions.columns import add_columns, aggregate, listed
from spindlecast.functions.labels import (
    COHORT,
    DAYS_TO_FAULT,
    IS_WATCHED,
    capped_days_to_fault,
    fails_within,
    is_trainable,
    split_name,
)
from spindlecast.operators.ranking import sum_before, top_per_group
from spindlecast.operators.skew import lookup_join
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.smart import AMBIGUOUS_NEGATIVE_ROWS, HORIZON_DAYS, NO_FAULT_TAG
from spindlecast.sources.scratch import materialize

_HAS_DISK = " AND ".join(f"{key} IS NOT NULL" for key in DISKS.keys)
_TAG_OR_DEFAULT = {"tag": f"coalesce(tag, {NO_FAULT_TAG})"}


def get_valid_faults(faults_df: DataFrame) -> DataFrame:
    """Return the fault records with a non-null disk key and date. A null tag defaults to -1."""
    return add_columns(
        faults_df.filter(f"{_HAS_DISK} AND fault_time IS NOT NULL"), _TAG_OR_DEFAULT
    )


def get_first_faults(faults_df: DataFrame) -> DataFrame:
    """Return one row per failed disk with its earliest `fault_time`."""
    return aggregate(
        get_valid_faults(faults_df), DISKS.keys, {"fault_time": "min(fault_time)"}
    )


def _deduplicate_faults(faults_df: DataFrame) -> DataFrame:
    cleaned_df = add_columns(faults_df.filter(_HAS_DISK), _TAG_OR_DEFAULT)
    return aggregate(
        cleaned_df, [*DISKS.keys, "fault_time", "tag"], {"n_copies": "count(*)"}
    )


def attach_faults(
    df: DataFrame, faults_df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Left join each reading to every fault record for its disk. Unmatched readings appear once, with tag -1.

    `fault_no` numbers a disk's fault records from 1, earliest first, and is 0 for unmatched readings, so filtering on
    `fault_no <= 1` gives exactly one row per reading. See `lookup_join` for `sized_like`.
    """
    prior_count_expr = sum_before("n_copies", DISKS.keys, "fault_time NULLS LAST, tag")
    deduplicated_df = _deduplicate_faults(faults_df).selectExpr(
        "*", f"{prior_count_expr} + 1 AS first_no"
    )
    # Duplicates are joined as one record. Count them in skew detection too, since they fan out after the join.
    skew_keys_df = (
        (df if sized_like is None else sized_like)
        .select(*DISKS.keys)
        .union(faults_df.select(*DISKS.keys))
    )
    joined_df = lookup_join(df, deduplicated_df, DISKS.keys, sized_like=skew_keys_df)
    fault_numbers_expr = (
        "if(first_no IS NULL, array(0L), sequence(first_no, first_no + n_copies - 1))"
    )
    exploded_df = joined_df.selectExpr(
        "*", f"explode({fault_numbers_expr}) AS fault_no"
    ).drop("n_copies", "first_no")
    return add_columns(exploded_df, _TAG_OR_DEFAULT)


def label_by_record(
    df: DataFrame,
    faults_df: DataFrame,
    horizon: int = HORIZON_DAYS,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `attach_faults` and derive each row's `label` from its own fault record."""
    return add_columns(
        attach_faults(df, faults_df, sized_like), {"label": fails_within(horizon)}
    )


def label_by_first_fault(
    df: DataFrame, faults_df: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Add the disk's earliest `fault_time` and the `label` derived from it. The row count is unchanged."""
    return add_columns(
        lookup_join(df, get_first_faults(faults_df), DISKS.keys),
        {"label": fails_within(horizon)},
    )


def with_time_to_failure(
    df: DataFrame, faults_df: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Add the regression target `target_days`, which is `days_to_fault` clamped between 0 and the horizon."""
    target_exprs = {
        "days_to_fault": DAYS_TO_FAULT,
        "target_days": capped_days_to_fault(horizon),
        "beyond_horizon": f"{fails_within(horizon)} = 0",
    }
    return add_columns(
        lookup_join(df, get_first_faults(faults_df), DISKS.keys), target_exprs
    ).drop("fault_time")


def drop_last_watched(
    labelled_df: DataFrame, n: int = AMBIGUOUS_NEGATIVE_ROWS
) -> DataFrame:
    """Drop each disk's last `n` rows matching `IS_WATCHED` from the output of `label_by_record`.

    The last negatives before the horizon closely resemble the first positives within it. Each disk's cutoff is computed
    from the key and sort columns only and then joined back, which avoids sorting the wide rows.
    """
    if n == 0:
        return labelled_df
    order_by = [*DISKS.order, "tag", "fault_time", "fault_no"]
    sort_key = f"struct({listed(order_by)})"
    watched_df = labelled_df.filter(IS_WATCHED).select(*DISKS.keys, *order_by)
    latest_df = top_per_group(
        watched_df, DISKS.keys, [f"{name} DESC" for name in order_by], n, "_rank"
    )
    cutoffs_df = materialize(
        aggregate(latest_df, DISKS.keys, {"_cutoff": f"min({sort_key})"})
    )
    return (
        lookup_join(labelled_df, cutoffs_df, DISKS.keys)
        .filter(f"NOT {IS_WATCHED} OR {sort_key} < _cutoff")
        .select(*labelled_df.columns)
    )


def drop_near_fault(
    labelled_df: DataFrame, buffer_days: int = HORIZON_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Drop negatives up to `buffer_days` outside the horizon. The buffer is in calendar days rather than rows."""
    return labelled_df.filter(
        f"coalesce({DAYS_TO_FAULT} NOT BETWEEN {horizon + 1} AND {horizon + buffer_days}, true)"
    )


def drop_after_fault(labelled_df: DataFrame) -> DataFrame:
    """Drop readings dated after their fault. They are labelled positive, but the failure has already occurred."""
    return labelled_df.filter("fault_time IS NULL OR dt <= fault_time")


def cohort_sizes(
    df: DataFrame, faults_df: DataFrame, splits: Mapping[str, Period]
) -> DataFrame:
    """Count labelled reading-fault pairs and disks by time split, disk model, fault type and cohort.

    Readings outside `splits` are assigned to 'unused'. Both sides are pre-aggregated to counts, which are multiplied
    after the join.
    """
    daily_df = aggregate(df, DISKS.entity_day, {"n_readings": "count(*)"})
    labelled_df = add_columns(
        lookup_join(
            daily_df, _deduplicate_faults(faults_df), DISKS.keys, spread_by="dt"
        ),
        {**_TAG_OR_DEFAULT, "label": fails_within()},
    )
    labelled_df = add_columns(
        labelled_df,
        {"split_name": f"coalesce({split_name(splits)}, 'unused')", "cohort": COHORT},
    )
    group_cols = ["split_name", "model", "tag", "cohort"]
    per_disk_df = aggregate(
        labelled_df,
        [*group_cols, "serial_number"],
        {"n_rows": "sum(n_readings * coalesce(n_copies, 1))"},
    )
    return aggregate(
        per_disk_df, group_cols, {"n_rows": "sum(n_rows)", "n_disks": "count(*)"}
    ).selectExpr(
        "*",
        "n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS share",
        f"{is_trainable()} AS trainable_type",
    )
