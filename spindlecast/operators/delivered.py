"""Point-in-time features that use only the rows delivered as of each day.

A row is on time, late or early depending on how its delivery date, `file_day`, compares with its event date, `dt`.
With these operators, a multi-day batch produces exactly the same results as a separate run on each day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spindlecast import settings
from spindlecast.functions.columns import aggregate, array_of, listed, named
from spindlecast.operators.carry import last_before
from spindlecast.operators.skew import lookup_join, measure_skew
from spindlecast.operators.trailing import TrailingStat, distinct_metrics
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.smart import LOOKBACK_DAYS
from spindlecast.sources.scratch import materialize


def select_last_value_rows(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compact `df` to the rows that can supply a previous value to a later day, nulling out superseded values.

    Keeps each metric's last non-null value per disk for on-time rows, and per disk, `dt` and `file_day` for late or
    early rows. This usually leaves a single row, regardless of the input row count.
    """
    sort_key = "struct(dt, row_id, file_day) AS place"
    last_values = {
        x: f"max(if({x} IS NULL, NULL, struct({sort_key}, {x} AS value)))"
        for x in metrics
    }
    keyed_df = df.selectExpr(
        "*", "if(dt = file_day, NULL, struct(dt, file_day)) AS _lane"
    )
    row_values = {x: f"if({x}.place.row_id = row_id, {x}.value, NULL)" for x in metrics}
    return (
        aggregate(keyed_df, [*DISKS.keys, "_lane"], last_values)
        .selectExpr(
            "*",
            f"inline(array_distinct(array_compact({array_of(f'{x}.place' for x in metrics)})))",
        )
        .selectExpr(*DISKS.identity, "file_day", *named(row_values))
    )


def _expand_to_visible_days(
    df: DataFrame,
    metrics: Sequence[str],
    period: Period,
    lookback_days: int,
    hot_key_filter: str | None,
) -> DataFrame:
    """Explode late and early rows to each day of `period` they are visible (`_seen_on`). On-time rows appear once."""
    until = f"least(date_add(file_day, {lookback_days}), DATE '{period.end}')"
    if hot_key_filter is None:
        bounded_df = df.selectExpr("*", f"{until} AS _until")
    else:
        # A disk reporting in a loop with a wrong clock sends only late or early rows. Carry only their last values forward.
        skew_filter = f"{hot_key_filter} AND dt != file_day"
        bounded_df = df.selectExpr(
            "*", f"if({skew_filter}, least(dt, {until}), {until}) AS _until"
        ).unionByName(
            select_last_value_rows(df.filter(skew_filter), metrics).selectExpr(
                "*", f"{until} AS _until"
            ),
            allowMissingColumns=True,
        )
    since = f"greatest(dt, file_day, DATE '{period.start}')"
    visible_days = (
        f"if({since} <= _until, sequence(unix_date({since}), unix_date(_until)), NULL)"
    )
    return bounded_df.selectExpr(
        "*",
        f"explode(if(dt = file_day, array(unix_date(dt)), {visible_days})) AS _seen_on",
    )


def with_previous_delivered(
    df: DataFrame,
    metrics: Sequence[str],
    period: Period,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the on-time readings in `period` with point-in-time correct `x_shift` values.

    A reading is on time if `dt` equals `file_day`. Its history is the disk's earlier rows delivered on that day or in
    the preceding `lookback_days`, so late-arriving rows count from their delivery date.

    On-time rows expire in event order, so only the latest one matters. Late and early rows do not, so each is
    replicated to every day on which it is visible. Each reading then takes the later of two candidates: the last
    on-time value and the last value replicated to its own day.
    """
    df = df.filter(period.with_lead_in(lookback_days).holds("file_day"))
    skew = measure_skew(df, DISKS.keys, DISKS.position, part="dt != file_day")
    expanded = _expand_to_visible_days(
        df, metrics, period, lookback_days, skew.heavy_in_part
    )
    candidate_exprs, shift_exprs = {}, {}
    for name in metrics:
        observation = f"struct(dt, row_id, _seen_on, {name} AS value)"
        candidate_exprs[f"_on_time_{name}"] = (
            f"if({name} IS NOT NULL AND dt = file_day, {observation}, NULL)"
        )
        candidate_exprs[f"_off_time_{name}"] = (
            f"if({name} IS NOT NULL AND dt != file_day, {observation}, NULL)"
        )
        on_time = f"if(_seen_on - _on_time_{name}._seen_on <= {lookback_days}, _on_time_{name}, NULL)"
        off_time = f"if(_seen_on = _off_time_{name}._seen_on, _off_time_{name}, NULL)"
        shift_exprs[f"{name}_shift"] = f"greatest({on_time}, {off_time}).value"
    lagged = last_before(
        expanded, candidate_exprs, DISKS.keys, ("_seen_on", *DISKS.order), skew
    )
    return lagged.filter(f"dt = file_day AND {period.holds()}").selectExpr(
        *df.columns, *named(shift_exprs)
    )


def delivered_totals(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pre-aggregate each metric's sum and count per disk, `dt` and `file_day` for computing trailing means."""
    agg_exprs = {
        f"{name}_{agg}": f"{agg}({name})"
        for name in metrics
        for agg in ("sum", "count")
    }
    return aggregate(df, [*DISKS.entity_day, "file_day"], agg_exprs)


def with_delivered_means(
    df: DataFrame, totals: DataFrame, means: Sequence[TrailingStat], period: Period
) -> DataFrame:
    """Add trailing means to the rows in `period`, using only the `delivered_totals` available as of each row's day.

    A sliding window cannot exclude late-arriving data on one day and include it on the next. Each total is therefore
    exploded to the days it contributes to, spanning at most one window length. For each day, totals are summed into
    age buckets bounded by consecutive window lengths, and the buckets are then combined into windows.
    """
    if not means:
        return df
    bounds = sorted({mean.days for mean in means})
    first_day = f"unix_date(greatest(date_add(dt, 1), file_day, DATE '{period.start}'))"
    last_day = f"unix_date(least(date_add(dt, {bounds[-1]}), DATE '{period.end}'))"
    age_bucket = (
        "CASE "
        + " ".join(
            f"WHEN _for_day - unix_date(dt) <= {end} THEN {end}" for end in bounds
        )
        + " END"
    )
    agg_cols = [
        f"{metric}_{agg}"
        for metric in distinct_metrics(means)
        for agg in ("sum", "count")
    ]

    # Repartition first so the explode and re-aggregation run in the same task, which then holds about one row per
    # total and age bucket.
    visible_totals = totals.filter(f"{first_day} <= {last_day}")
    n_tasks = settings.compute_task_count(
        df.sparkSession, visible_totals.count() * len(bounds)
    )
    exploded = (
        visible_totals.repartition(n_tasks, *DISKS.keys)
        .selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS _for_day")
        .selectExpr(
            *DISKS.keys,
            "date_from_unix_date(_for_day) AS dt",
            f"{age_bucket} AS _stretch",
            *agg_cols,
        )
    )
    sums = f"struct({listed(f'sum({col}) AS {col}' for col in agg_cols)})"
    bucket_totals = aggregate(
        exploded, [*DISKS.entity_day, "_stretch"], {"_sums": sums}
    )
    pivot_exprs = {
        f"_to_{end}": f"any_value(if(_stretch = {end}, _sums, NULL), true)"
        for end in bounds
    }
    pivoted = aggregate(bucket_totals, DISKS.entity_day, pivot_exprs)

    def sum_buckets(mean: TrailingStat, agg: str) -> str:
        return " + ".join(
            f"coalesce(_to_{end}.{mean.metric}_{agg}, 0)"
            for end in bounds
            if end <= mean.days
        )

    mean_exprs = {
        mean.name: f"try_divide({sum_buckets(mean, 'sum')}, {sum_buckets(mean, 'count')})"
        for mean in means
    }
    means_by_day = materialize(
        pivoted.selectExpr(*DISKS.entity_day, *named(mean_exprs))
    )
    n_join_tasks = settings.compute_task_count(
        df.sparkSession, (df.count() + means_by_day.count()) * len(bounds)
    )
    return lookup_join(df, means_by_day, DISKS.entity_day, n_tasks=n_join_tasks)
