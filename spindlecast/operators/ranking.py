"""Ranking and cumulative sums over groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from spindlecast import settings
from spindlecast.functions.columns import aggregate, listed, unpivot_by_name
from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per group according to `order_by` (e.g. `"pred DESC"`), numbered from 1 in `rank_col`.

    Spark limits each task's output to `k` rows per group before the shuffle, so no task receives an entire group. That
    optimization only applies up to a threshold on `k`; above it, a first pass over salted groups has the same effect.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_top_k(
        candidates_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {listed(partition_cols)} ORDER BY {listed(order_by)})"
        return candidates_df.selectExpr("*", f"{row_number_expr} AS {rank_col}").filter(
            f"{rank_col} <= {k}"
        )

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.selectExpr(
            "*", f"pmod(hash(*), {settings.get_shuffle_partitions(spark)}) AS _salt"
        )
        df = select_top_k(salted_df, [*group_cols, "_salt"]).drop("_salt", rank_col)
    return select_top_k(df, group_cols)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per group according to `order_by`, with all columns."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def with_score_bands(
    counts_df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Range partition by group and score into ascending, similarly sized bands, adding the partition ID as `band`.

    A group's cumulative sum can then be computed as a window sum within each band plus the totals of preceding bands.
    Range boundaries are resampled on every action, so materialize the result before reusing it.
    """
    return counts_df.repartitionByRange(*group_cols, score_col).selectExpr(
        "*", "spark_partition_id() AS band"
    )


def sum_before(value: str, group_cols: Sequence[str], order_by: str) -> str:
    """Build SQL for the cumulative sum of `value` per group, ordered by `order_by` and excluding the current row."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(sum({value}) OVER (PARTITION BY {listed(group_cols)} ORDER BY {order_by} {frame}), 0)"


def with_sums_before(
    df: DataFrame,
    sums: Mapping[str, str],
    group_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `sum_before` for each value in `sums`, computed per band to scale to any group size or the whole table."""
    group_cols = ["_whole_table", *group_cols]
    banded_df = materialize(
        with_score_bands(
            df.selectExpr("*", "true AS _whole_table"),
            [*group_cols, *order_by[:-1]],
            order_by[-1],
        )
    )
    totals_df = aggregate(
        banded_df,
        [*group_cols, "band"],
        {name: f"sum({value})" for name, value in sums.items()},
    )
    offsets_df = totals_df.selectExpr(
        *group_cols,
        "band",
        *(f"{sum_before(name, group_cols, 'band')} AS _{name}_below" for name in sums),
    )
    within_band_exprs = (
        f"{sum_before(value, [*group_cols, 'band'], listed(order_by))} AS _{name}_within"
        for name, value in sums.items()
    )
    joined_df = banded_df.selectExpr("*", *within_band_exprs).join(
        offsets_df, [*group_cols, "band"]
    )
    return joined_df.selectExpr(
        *df.columns, *(f"_{name}_below + _{name}_within AS {name}" for name in sums)
    )


def with_percentile_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    score_cols: Mapping[str, str],
    spread_by: str = "row_id",
) -> DataFrame:
    """Add within-group percentile ranks. `score_cols` maps each output column to the score column it ranks.

    The percentile rank is the fraction of the group's other rows with a strictly lower score, or 0 for a single-row
    group. It is computed per band on the distinct scores and joined back, with skewed scores salted by the `spread_by`
    column. `df` is scanned multiple times.
    """
    rank_keys = [*group_cols, "_standing"]
    unpivoted_df = unpivot_by_name(
        df,
        group_cols,
        "_standing",
        {name: {"_score": score_col} for name, score_col in score_cols.items()},
    )
    counts_df = materialize(
        with_score_bands(
            aggregate(unpivoted_df, [*rank_keys, "_score"], {"n": "count(*)"}),
            rank_keys,
            "_score",
        )
    )
    offsets_df = aggregate(counts_df, [*rank_keys, "band"], {"n": "sum(n)"}).selectExpr(
        *rank_keys,
        "band",
        f"{sum_before('n', rank_keys, 'band')} AS in_lower_bands",
        f"sum(n) OVER (PARTITION BY {listed(rank_keys)}) AS in_group",
    )
    ranks_df = materialize(
        counts_df.selectExpr(
            "*", f"{sum_before('n', [*rank_keys, 'band'], '_score')} AS lower_in_band"
        )
        .join(offsets_df, [*rank_keys, "band"])
        .selectExpr(
            *rank_keys,
            "_score",
            "(in_lower_bands + lower_in_band) / greatest(in_group - 1, 1) AS _share",
        )
    )
    result_df = df
    for name, score_col in score_cols.items():
        score_ranks_df = ranks_df.filter(f"_standing = '{name}'").selectExpr(
            *group_cols, f"_score AS {score_col}", f"_share AS {name}"
        )
        result_df = lookup_join(
            result_df,
            score_ranks_df,
            [*group_cols, score_col],
            spread_by=spread_by,
            sized_like=df,
        )
    return result_df.select(*df.columns, *score_cols)


def with_blended_score(
    df: DataFrame, weights: Mapping[str, float], group_cols: Sequence[str] = ("dt",)
) -> DataFrame:
    """Add `blend`, the weighted mean of the scores' percentile ranks. Ranking normalizes their different scales."""
    score_cols = {f"_{score_col}_standing": score_col for score_col in weights}
    weighted_sum_expr = " + ".join(
        f"{float(weights[score_col])}D * {name}"
        for name, score_col in score_cols.items()
    )
    blend_expr = f"({weighted_sum_expr}) / {float(sum(weights.values()))}D AS blend"
    return with_percentile_ranks(df, group_cols, score_cols).selectExpr(
        *df.columns, blend_expr
    )
