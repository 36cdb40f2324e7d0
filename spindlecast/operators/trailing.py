"""Trailing-window statistics for each reading, and the reading's deviation from them.

An N-day window for a reading dated d covers the calendar days d-N to d-1. The current day is always excluded, and
duplicate readings are all included.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import astuple, dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame

from spindlecast import settings
from spindlecast.functions.columns import (
    add_columns,
    aggregate,
    array_of,
    listed,
    named,
)
from spindlecast.operators.batched_windows import (
    BATCHED_STATISTICS,
    with_batched_windows,
)
from spindlecast.operators.skew import apply_with_skew_split, lookup_join
from spindlecast.panel import DISKS, Panel
from spindlecast.smart import MONTH_DAYS, WINDOWS
from spindlecast.sources.scratch import materialize

# "excess" is the mean minus the minimum. Unlike the mean, it does not lose precision for large counter values.
STATISTICS = ("mean", "max", "min", "sum", "count", "std", "excess")
_DISPERSION_STATS = ("std", "excess")

# A sum of squares below this limit fits in a `bigint` with a safe margin against overflow.
_MAX_INTEGER_SUM_OF_SQUARES = 2.0**61


@dataclass(frozen=True)
class TrailingStat:
    """A statistic of one metric over the `days` days preceding a reading."""

    metric: str
    statistic: str
    days: int

    def __post_init__(self) -> None:
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"unknown statistic {self.statistic!r}; choose from {listed(STATISTICS)}"
            )
        if self.days < 1:
            raise ValueError("a trailing window covers at least one day")

    @property
    def name(self) -> str:
        """The output column name, e.g. `x_max_7_days`. A monthly window uses `x_max` and a 1-day mean `x_1_days`."""
        if self.days == MONTH_DAYS:
            return f"{self.metric}_{self.statistic}"
        if (self.statistic, self.days) == ("mean", 1):
            return f"{self.metric}_1_days"
        return f"{self.metric}_{self.statistic}_{self.days}_days"


def trailing(
    statistic: str, metrics: Iterable[str], windows: Sequence[int] = WINDOWS
) -> list[TrailingStat]:
    """Return a `TrailingStat` for every combination of metric and window, grouped by metric."""
    return [
        TrailingStat(metric, statistic, days) for metric in metrics for days in windows
    ]


def with_trailing(
    df: DataFrame,
    stats: Sequence[TrailingStat],
    panel: Panel = DISKS,
    in_chunks: bool = False,
    only: str | None = None,
) -> DataFrame:
    """Add a column for each of `stats`. An empty window yields null, or 0 for a count.

    For non-skewed entities, all statistics share one shuffle and one sort. Skewed entities are pre-aggregated into
    daily digests, so their windows run over days rather than rows, and the results are joined back to the input.

    With `in_chunks`, the input is counted and repartitioned so each task is small enough to sort and write its output.
    With `only`, just the rows matching that SQL predicate are returned; the others still count as window history.
    """

    def transform_split(split_df: DataFrame, panel: Panel) -> DataFrame:
        if in_chunks:
            n_tasks = settings.compute_task_count(
                split_df.sparkSession, split_df.count()
            )
            if panel.skew.heavy is None:
                split_df = split_df.repartition(n_tasks, *panel.keys)
            else:
                split_df = split_df.repartitionByRange(n_tasks, *panel.order)
        return with_trailing_for_split(split_df, stats, panel, only)

    return (
        apply_with_skew_split(df, transform_split, panel)
        if stats
        else df.filter(only or "true")
    )


def with_trailing_for_split(
    df: DataFrame, stats: Sequence[TrailingStat], panel: Panel, only: str | None = None
) -> DataFrame:
    """Add trailing statistics to one split of `apply_with_skew_split`, whose rows are all skewed or all non-skewed."""
    if panel.skew.heavy is not None and stats:
        return _trailing_from_daily_digests(df, stats, panel).filter(only or "true")
    dtypes = dict(df.dtypes)
    if only and all(
        stat.statistic in BATCHED_STATISTICS and dtypes.get(stat.metric) == "double"
        for stat in stats
    ):
        return with_batched_windows(
            df, {stat.name: astuple(stat) for stat in stats}, panel, only
        )
    return _compute_sliding_stats(
        df, df.columns, stats, _ROW_TEMPLATES, panel, _find_integer_metrics(df, stats)
    ).filter(only or "true")


def _find_integer_metrics(df: DataFrame, stats: Sequence[TrailingStat]) -> list[str]:
    """Return the metrics whose standard deviation can be computed from exact integer sums, e.g. normalized values.

    This scans every row. Metrics with an "excess" statistic are skipped, as their window values are collected anyway.
    """
    excess_metrics = distinct_metrics(
        stat for stat in stats if stat.statistic == "excess"
    )
    metrics = distinct_metrics(
        stat
        for stat in stats
        if stat.statistic == "std" and stat.metric not in excess_metrics
    )
    if not metrics:
        return []
    checks = (
        f"bool_or({x} != rint({x})) OR sum(double({x}) * {x}) >= {_MAX_INTEGER_SUM_OF_SQUARES}D"
        for x in metrics
    )
    return [
        metric
        for metric, needs_double in zip(metrics, df.selectExpr(*checks).first())
        if not needs_double
    ]


@dataclass(frozen=True)
class _AggregateTemplates:
    """SQL templates that aggregate metric `{x}` over window `{over}`, for either raw rows or daily digests.

    `items` collects the rows in the frame. For an element `one` of that list, `distances` is the sum of its values'
    deviations from `{origin}` and `squares` is the sum of the squared deviations.
    """

    count: str
    sum: str
    min: str
    max: str
    items: str
    distances: str
    squares: str


_ROW_TEMPLATES = _AggregateTemplates(
    count="count({x}) {over}",
    sum="sum({x}) {over}",
    min="min({x}) {over}",
    max="max({x}) {over}",
    items="collect_list({x}) {over}",
    distances="(one - {origin})",
    squares="(one - {origin}) * (one - {origin})",
)
_DIGEST_TEMPLATES = _AggregateTemplates(
    count="coalesce(sum({x}.n) {over}, 0)",
    sum="sum({x}.total) {over}",
    min="min({x}.low) {over}",
    max="max({x}.high) {over}",
    items="collect_list(if({x}.n > 0, {x}, NULL)) {over}",
    distances="one.n * (one.low - {origin} + one.excess)",
    squares="one.n * (pow(one.low - {origin} + one.excess, 2) + one.variance)",
)


def _over_clause(panel: Panel, frame: str) -> str:
    return f"OVER (PARTITION BY {listed(panel.keys)} ORDER BY {panel.day} {frame})"


def _compute_sliding_stats(
    df: DataFrame,
    keep_cols: Sequence[str],
    stats: Sequence[TrailingStat],
    templates: _AggregateTemplates,
    panel: Panel,
    integer_metrics: Collection[str] = (),
) -> DataFrame:
    """Compute `stats` in a single pass over each series and return them with `keep_cols`.

    Spark re-aggregates a sliding frame for every day, so overlapping windows would rescan the same days. Instead, each
    metric's windows are split into disjoint segments whose aggregates are then combined. Counts are differences of
    running counts, which is cheaper still. Sums are not, because one huge value would ruin the precision of all later
    sums.

    Dispersion statistics shift values by the minimum of the most recent non-empty segment. That value is in every
    non-empty window, so large counter values cause no loss of precision. This requires collecting each segment's
    values, except for `integer_metrics`, whose running sums are exact integers.
    """
    window_exprs = {}
    origin_exprs = {}
    total_exprs = {}

    def register_expr(stage: dict[str, str], sql: str) -> str:
        """Register `sql` in `stage` so it is computed once for all statistics, and return its column alias."""
        return stage.setdefault(
            sql, f"_part_{len(window_exprs) + len(origin_exprs) + len(total_exprs)}"
        )

    def register_window(
        template: str, metric: str, frame_start: int | str, frame_end: int
    ) -> str:
        frame = f"RANGE BETWEEN {frame_start} PRECEDING AND {frame_end} PRECEDING"
        return register_expr(
            window_exprs, template.format(x=metric, over=_over_clause(panel, frame))
        )

    def register_segments(
        template: str, stat: TrailingStat, shared_with: Collection[str]
    ) -> list[str]:
        bounds = sorted(
            {
                s.days
                for s in stats
                if s.metric == stat.metric and s.statistic in shared_with
            }
        )
        return [
            register_window(template, stat.metric, hi, lo + 1)
            for lo, hi in pairwise([0, *bounds])
            if hi <= stat.days
        ]

    def build_stddev_expr(count: str, deviation_sum: str, square_sum: str) -> str:
        variance = f"({count} * {square_sum} - pow({deviation_sum}, 2)) / ({count} * ({count} - 1D))"
        return f"if({count} > 1, sqrt({variance}), NULL)"

    def build_integer_stddev_expr(stat: TrailingStat, count: str) -> str:
        total, square_sum = (
            f"({register_window(sql, stat.metric, 'UNBOUNDED', 1)} - {register_window(sql, stat.metric, 'UNBOUNDED', stat.days + 1)})"
            for sql in (
                "coalesce(sum(bigint({x})) {over}, 0)",
                "coalesce(sum(bigint({x}) * bigint({x})) {over}, 0)",
            )
        )
        count, total, square_sum = (
            register_expr(origin_exprs, sql) for sql in (count, total, square_sum)
        )
        # Measure deviations from the integer part of the mean.
        origin = f"({total} DIV {count})"
        deviation_sum = f"({total} % {count})"
        return build_stddev_expr(
            count,
            deviation_sum,
            f"double({square_sum} - {origin} * ({total} + {deviation_sum}))",
        )

    def build_dispersion_expr(stat: TrailingStat, count: str) -> str:
        longest_stat = replace(stat, days=max(other.days for other in stats))
        origin = register_expr(
            origin_exprs,
            f"coalesce({listed(register_segments(templates.min, longest_stat, _DISPERSION_STATS))})",
        )
        list_cols, min_cols, max_cols = (
            register_segments(sql, stat, _DISPERSION_STATS)
            for sql in (templates.items, templates.min, templates.max)
        )

        def build_sum_expr(term: str) -> str:
            merge_lambda = f"(so_far, one) -> so_far + {term.format(origin=origin)}"
            segment_sums = (
                f"if({min_col} = {origin} AND {max_col} = {origin}, 0D, aggregate({list_col}, 0D, {merge_lambda}))"
                for list_col, min_col, max_col in zip(list_cols, min_cols, max_cols)
            )
            return f"({' + '.join(register_expr(total_exprs, sql) for sql in segment_sums)})"

        deviation_sum = build_sum_expr(templates.distances)
        if stat.statistic == "excess":
            return f"{origin} - least({listed(min_cols)}, NULL) + try_divide({deviation_sum}, {count})"
        return build_stddev_expr(
            count, deviation_sum, build_sum_expr(templates.squares)
        )

    def build_stat_expr(stat: TrailingStat) -> str:
        if stat.statistic == "max":
            return f"greatest({listed(register_segments(templates.max, stat, ['max']))}, NULL)"
        if stat.statistic == "min":
            return f"least({listed(register_segments(templates.min, stat, ['min']))}, NULL)"
        running_count, expired_count = (
            register_window(templates.count, stat.metric, "UNBOUNDED", offset)
            for offset in (1, stat.days + 1)
        )
        count = f"({running_count} - {expired_count})"
        if stat.statistic == "count":
            return count
        if stat.statistic in _DISPERSION_STATS:
            return (
                build_integer_stddev_expr(stat, count)
                if stat.metric in integer_metrics
                else build_dispersion_expr(stat, count)
            )
        total = " + ".join(
            f"coalesce({name}, 0D)"
            for name in register_segments(templates.sum, stat, ["sum", "mean"])
        )
        value = f"({total}) / {count}" if stat.statistic == "mean" else total
        return f"if({running_count} > {expired_count}, {value}, NULL)"

    stat_exprs = {stat.name: build_stat_expr(stat) for stat in stats}
    for stage in filter(None, (window_exprs, origin_exprs, total_exprs)):
        df = df.selectExpr("*", *(f"{sql} AS {name}" for sql, name in stage.items()))
    return df.selectExpr(*keep_cols, *named(stat_exprs))


def distinct_metrics(stats: Iterable[TrailingStat]) -> list[str]:
    """Return the distinct metrics used by `stats`, in order of first appearance."""
    return list(dict.fromkeys(stat.metric for stat in stats))


def _build_daily_digests(
    df: DataFrame, stats: Sequence[TrailingStat], panel: Panel
) -> DataFrame:
    """Build a `_digest` struct per entity, day and `_metric` index. Dispersion is measured from the daily minimum."""
    metrics = distinct_metrics(stats)
    keep_cols = list(panel.entity_day)
    digest_exprs = {
        "n": "count(_value)",
        "total": "sum(_value)",
        "low": "min(_value)",
        "high": "max(_value)",
    }
    if any(stat.statistic in _DISPERSION_STATS for stat in stats):
        daily_min_df = aggregate(
            df,
            panel.entity_day,
            {"_lows": array_of(f"min({name})" for name in metrics)},
        )
        df = lookup_join(
            df, materialize(daily_min_df), panel.entity_day, spread_by=panel.position
        )
        keep_cols = [*keep_cols, "_lows"]
        digest_exprs |= {
            "excess": "avg(_value - _lows[_metric])",
            "variance": "var_pop(_value - _lows[_metric])",
        }
    exploded_df = df.selectExpr(
        *keep_cols, f"posexplode({array_of(metrics)}) AS (_metric, _value)"
    )
    return aggregate(
        exploded_df,
        [*panel.entity_day, "_metric"],
        {"_digest": f"struct({listed(named(digest_exprs))})"},
    )


def _trailing_from_daily_digests(
    df: DataFrame, stats: Sequence[TrailingStat], panel: Panel
) -> DataFrame:
    """Compute `stats` from daily digests, with one series per metric so the query plan stays small for many metrics."""
    metrics = distinct_metrics(stats)
    metric_panel = panel.within("_metric")
    digests_df = _build_daily_digests(df, stats, panel)
    to_digest_stat = {stat: replace(stat, metric="_digest") for stat in stats}
    digest_stats = list(dict.fromkeys(to_digest_stat.values()))
    collect_expr = f"array_sort(collect_list(struct(_metric, {listed(digest_stat.name for digest_stat in digest_stats)})))"
    daily_stats_df = aggregate(
        _compute_sliding_stats(
            digests_df,
            metric_panel.entity_day,
            digest_stats,
            _DIGEST_TEMPLATES,
            metric_panel,
        ),
        panel.entity_day,
        {"_figures": collect_expr},
    )
    stat_exprs = {
        stat.name: f"_figures[{metrics.index(stat.metric)}].{to_digest_stat[stat].name}"
        for stat in stats
    }
    joined_df = lookup_join(
        df, materialize(daily_stats_df), panel.entity_day, spread_by=panel.position
    )
    return joined_df.selectExpr(*df.columns, *named(stat_exprs))


def deviation_name(metric: str, days: int) -> str:
    return (
        f"{metric}_recent_month_diff"
        if days == MONTH_DAYS
        else f"{metric}_{days}_days_diff"
    )


def with_deviations(
    df: DataFrame,
    metrics: Sequence[str],
    windows: Sequence[int] = WINDOWS,
    unsigned: Collection[int] = (),
) -> DataFrame:
    """Add each metric's difference from its precomputed trailing means, as an absolute value for `unsigned` windows."""
    deviations = {}
    for mean in trailing("mean", metrics, windows):
        diff = f"{mean.metric} - {mean.name}"
        deviations[deviation_name(mean.metric, mean.days)] = (
            f"abs({diff})" if mean.days in unsigned else diff
        )
    return add_columns(df, deviations)


def with_anomaly_score(
    df: DataFrame, metrics: Sequence[str], days: int = MONTH_DAYS, panel: Panel = DISKS
) -> DataFrame:
    """Add `anomaly_score`, the largest absolute z-score of any metric relative to its trailing window.

    `n_usable` counts the metrics that contribute to the score: those with a current value and a non-constant history.
    """
    min_stats, excess_stats, std_stats = (
        trailing(statistic, metrics, [days]) for statistic in ("min", "excess", "std")
    )
    z_scores = [
        f"try_divide(abs({minimum.metric} - {minimum.name} - {excess.name}), {std.name})"
        for minimum, excess, std in zip(min_stats, excess_stats, std_stats)
    ]
    return with_trailing(df, min_stats + excess_stats + std_stats, panel).selectExpr(
        *df.columns,
        f"{' + '.join(f'int({z_score} IS NOT NULL)' for z_score in z_scores)} AS n_usable",
        f"array_max({array_of(z_scores)}) AS anomaly_score",
    )
