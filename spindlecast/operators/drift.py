"""Measure drift in metric distributions between training and scoring data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spindlecast.functions.columns import aggregate, array_of
from spindlecast.operators.ranking import with_sums_before
from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize


def distribution_drift(
    train_df: DataFrame,
    test_df: DataFrame,
    metrics: Sequence[str],
    group_cols: Sequence[str],
    test_set_cols: Sequence[str],
) -> DataFrame:
    """Compare each test set, identified by `test_set_cols`, with the training rows that match on `group_cols`.

    Returns one row per test set, group and `metric`, with each side's non-null count and null rate, and `distance`:
    the exact Kolmogorov-Smirnov distance, or null if either side has no values. Rows are counted by value before the
    shuffle and the CDFs are computed per range partition, so neither a constant metric nor a high-cardinality counter
    overloads a single task.
    """
    metric_keys = [*test_set_cols, *group_cols, "metric_no"]
    test_counts_df = materialize(
        _value_counts(test_df, metrics, [*test_set_cols, *group_cols], "n_test")
    )
    test_sets_df = materialize(
        test_counts_df.select(*test_set_cols, *group_cols).distinct()
    )
    train_counts_df = lookup_join(
        _value_counts(train_df, metrics, group_cols, "n_train"),
        test_sets_df,
        group_cols,
        "inner",
        spread_by="value",
    )
    sides = ("train", "test")
    combined_df = train_counts_df.unionByName(test_counts_df, allowMissingColumns=True)
    count_aggs = {f"n_{side}": f"coalesce(sum(n_{side}), 0)" for side in sides}
    counts_df = materialize(aggregate(combined_df, [*metric_keys, "value"], count_aggs))

    total_aggs = {
        f"all_{side}": f"sum(if(value IS NULL, 0, n_{side}))" for side in sides
    }
    total_aggs |= {
        f"{side}_missing": f"try_divide(sum(if(value IS NULL, n_{side}, 0)), sum(n_{side}))"
        for side in sides
    }
    totals_df = materialize(aggregate(counts_df, metric_keys, total_aggs))
    cumulative_df = with_sums_before(
        counts_df.filter("value IS NOT NULL"),
        {f"lower_{side}": f"n_{side}" for side in sides},
        metric_keys,
        ["value"],
    )
    cdf_diff_expr = " - ".join(
        f"try_divide(lower_{side} + n_{side}, all_{side})" for side in sides
    )
    joined_df = lookup_join(
        cumulative_df, totals_df, metric_keys, spread_by="value", sized_like=counts_df
    )
    return totals_df.join(
        aggregate(joined_df, metric_keys, {"distance": f"max(abs({cdf_diff_expr}))"}),
        metric_keys,
        "left",
    ).selectExpr(
        *test_set_cols,
        *group_cols,
        f"{array_of(map(repr, metrics))}[metric_no] AS metric",
        *(f"all_{side} AS n_{side}" for side in sides),
        *(f"{side}_missing" for side in sides),
        "distance",
    )


def _value_counts(
    df: DataFrame, metrics: Sequence[str], group_cols: Sequence[str], count_col: str
) -> DataFrame:
    unpivoted_df = df.selectExpr(
        *group_cols, f"posexplode({array_of(metrics)}) AS (metric_no, value)"
    )
    return aggregate(
        unpivoted_df, [*group_cols, "metric_no", "value"], {count_col: "count(*)"}
    )
