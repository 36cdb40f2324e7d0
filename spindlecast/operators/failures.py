"""Analyze pre-fault telemetry, failure rates and the correlation of features with failure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spindlecast.functions.columns import add_columns, aggregate, array_of, listed
from spindlecast.functions.labels import DAYS_TO_FAULT
from spindlecast.operators.labels import get_valid_faults, get_first_faults
from spindlecast.operators.skew import lookup_join
from spindlecast.panel import DISKS
from spindlecast.smart import HORIZON_DAYS, MIN_CORRELATION, MONTH_DAYS


def _join_pre_fault_totals(
    df: DataFrame,
    events_df: DataFrame,
    min_days: int,
    max_days: int,
    daily_aggs: Mapping[str, str],
) -> DataFrame:
    """Join each fault in `events_df` to its disk's daily aggregates from `min_days` to `max_days` days before it.

    Only readings near a fault are shuffled, and they are aggregated by day before the join fans out to a disk's faults.
    """
    fault_ranges_df = aggregate(
        events_df, DISKS.keys, {"_first": "min(fault_time)", "_last": "max(fault_time)"}
    )
    in_range_df = lookup_join(df, fault_ranges_df, DISKS.keys, "inner").filter(
        f"dt BETWEEN date_sub(_first, {max_days}) AND date_sub(_last, {min_days})"
    )
    daily_df = aggregate(
        in_range_df, DISKS.entity_day, {"n_rows": "count(*)", **daily_aggs}
    )
    return daily_df.join(events_df, list(DISKS.keys)).filter(
        f"{DAYS_TO_FAULT} BETWEEN {min_days} AND {max_days}"
    )


def summarize_pre_fault_history(
    df: DataFrame, faults_df: DataFrame, metrics: Sequence[str], days: int = MONTH_DAYS
) -> DataFrame:
    """Return one row per disk and fault date with each metric's mean and maximum over the preceding `days`."""
    event_keys = [*DISKS.keys, "fault_time"]
    events_df = get_valid_faults(faults_df).select(*event_keys).distinct()
    daily_aggs = {
        f"{x}_{stat}": f"{stat}({x})"
        for x in metrics
        for stat in ("sum", "count", "max")
    }
    summary_aggs = {"n_rows": "sum(n_rows)", "last_dt": "max(dt)"}
    for x in metrics:
        summary_aggs |= {
            f"{x}_mean": f"try_divide(sum({x}_sum), sum({x}_count))",
            f"{x}_max": f"max({x}_max)",
        }
    history_df = aggregate(
        _join_pre_fault_totals(df, events_df, 1, days, daily_aggs),
        event_keys,
        summary_aggs,
    )
    return add_columns(
        events_df.join(history_df, event_keys, "left"),
        {"n_rows": "coalesce(n_rows, 0)"},
    )


def profile_by_days_to_fault(
    df: DataFrame, faults_df: DataFrame, metrics: Sequence[str], days: int
) -> DataFrame:
    """Compute each metric's mean and share of positive values by disk model, fault type and `days_before` the fault."""
    events_df = (
        get_valid_faults(faults_df).select(*DISKS.keys, "fault_time", "tag").distinct()
    )
    daily_aggs, summary_aggs = {}, {"n_rows": "sum(n_rows)", "n_disks": "count(*)"}
    for x in metrics:
        daily_aggs |= {
            f"{x}_sum": f"sum({x})",
            f"{x}_count": f"count({x})",
            f"{x}_positive": f"count_if({x} > 0)",
        }
        summary_aggs[f"{x}_mean"] = f"try_divide(sum({x}_sum), sum({x}_count))"
        summary_aggs[f"{x}_positive_share"] = (
            f"try_divide(sum({x}_positive), sum({x}_count))"
        )
    pre_fault_df = add_columns(
        _join_pre_fault_totals(df, events_df, 0, days, daily_aggs),
        {"days_before": DAYS_TO_FAULT},
    )
    group_cols = ["model", "tag", "days_before"]
    per_disk_df = aggregate(
        pre_fault_df,
        [*group_cols, "serial_number"],
        {name: f"sum({name})" for name in ("n_rows", *daily_aggs)},
    )
    return aggregate(per_disk_df, group_cols, summary_aggs)


def failure_rates(
    df: DataFrame,
    faults_df: DataFrame,
    band_days: int = 30,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the annualized failure rate (failures per disk-year in service) by disk model and age band.

    A disk is in service on the days it reports, up to its first fault. The failure is attributed to the age band of its
    last day in service, unless that day is more than `horizon` days before the fault.
    """
    disk_days_df = df.select(*DISKS.entity_day).distinct()
    in_service_df = lookup_join(
        disk_days_df, get_first_faults(faults_df), DISKS.keys, spread_by="dt"
    ).filter("fault_time IS NULL OR dt <= fault_time")
    disk_window = f"OVER (PARTITION BY {listed(DISKS.keys)})"
    banded_df = in_service_df.selectExpr(
        "model",
        f"int(datediff(dt, min(dt) {disk_window}) DIV {band_days}) AS age_band",
        f"dt = max(dt) {disk_window} AND {DAYS_TO_FAULT} <= {horizon} AS fails",
    )
    counts_df = aggregate(
        banded_df,
        ["model", "age_band"],
        {"n_disk_days": "count(*)", "n_failures": "count_if(fails)"},
    )
    return counts_df.selectExpr(
        "*", "365 * n_failures / n_disk_days AS annual_failure_rate"
    )


def screen_by_correlation(
    labelled_df: DataFrame,
    features: Sequence[str],
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Compute each feature's Pearson correlation with the binary `label`, ignoring rows where the feature is null.

    The correlation is null if either variable is constant. `selected` flags features whose absolute correlation is at
    least `min_correlation`. With a 0/1 label, the correlation can be derived from each class's count, mean and variance,
    so one scan covers all features. They are unpivoted within that scan because Spark updates a few narrow aggregation
    buffers much faster than a single buffer with hundreds of columns.
    """
    class_aggs = {
        "n": "count(*)",
        "mean": "avg(x)",
        "variance": "var_pop(x)",
        "low": "min(x)",
        "high": "max(x)",
    }
    # With a plain `posexplode`, Spark would infer a filter on the array size and evaluate every feature twice.
    unpivoted_df = (
        labelled_df.selectExpr(
            "label", f"{array_of(f'double({name})' for name in features)} AS all_values"
        )
        .selectExpr("label", "posexplode_outer(all_values) AS (feature_no, x)")
        .filter("x IS NOT NULL")
    )
    stats_df = aggregate(
        aggregate(unpivoted_df, ["label", "feature_no"], class_aggs),
        ["feature_no"],
        {
            "n_rows": "sum(n)",
            "n_positive": "double(sum(n * label))",
            "gap": "max(if(label = 1, mean, NULL)) - max(if(label = 0, mean, NULL))",
            "within": "sum(n * variance)",
            "varies": "min(low) < max(high)",
        },
    )
    between_class_expr = (
        "gap * sqrt(try_divide(n_positive * (n_rows - n_positive), n_rows))"
    )
    correlations_df = stats_df.selectExpr(
        "feature_no",
        "n_rows",
        f"if(varies, try_divide({between_class_expr}, hypot({between_class_expr}, sqrt(within))), NULL) AS correlation",
    )
    feature_index_expr = (
        f"posexplode({array_of(map(repr, features))}) AS (feature_no, feature)"
    )
    feature_names_df = labelled_df.sparkSession.range(1).selectExpr(feature_index_expr)
    return feature_names_df.join(correlations_df, "feature_no", "left").selectExpr(
        "feature",
        "coalesce(n_rows, 0) AS n_rows",
        "correlation",
        f"coalesce(abs(correlation) >= {min_correlation}D, false) AS selected",
    )
