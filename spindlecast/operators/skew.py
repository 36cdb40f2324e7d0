"""Mitigate data skew so that a heavy key, such as a disk reporting in a loop, does not cause a straggler task.

Operators detect keys that are too large for a single task and distribute them across many. Skew detection only affects
the query plan: every row is processed and the result is the same either way.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spindlecast import settings
from spindlecast.functions.columns import aggregate, listed, quoted
from spindlecast.panel import DISKS, Panel, Skew
from spindlecast.sources.scratch import materialize

# Expected sample count for a key exactly at the skew threshold, which estimates its size to within about 10%.
_SAMPLES_PER_HEAVY_KEY = 100

# Track only this many of the largest keys. Any other key is too small a fraction of the table to delay a stage.
_MAX_HEAVY_KEYS = 10_000

# Salts are hash partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 8
_MAX_SALTS = 16_384


def heavy_key_predicate(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching keys too large for a single task, or None if there are none."""
    return measure_skew(df, keys).heavy


def measure_skew(
    df: DataFrame, keys: Sequence[str], position: str = "0", part: str = "false"
) -> Skew:
    """Estimate row counts per key from a small sample of the key columns, with minimal shuffle."""
    threshold_rows = settings.get_skew_threshold_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HEAVY_KEY / threshold_rows)
    key_hash = f"xxhash64({listed(keys)})"
    min_samples = threshold_rows * fraction
    keys_df = df.selectExpr(
        f"{key_hash} AS key_hash",
        f"double({position}) AS position",
        f"{part} AS in_part",
    )
    key_aggs = {
        "n": "count(*)",
        "n_in_part": "count_if(in_part)",
        "span": "max(position) - min(position)",
    }
    key_stats_df = aggregate(keys_df.sample(fraction, seed=0), ["key_hash"], key_aggs)
    heavy_keys = (
        key_stats_df.filter(f"n >= {min_samples}")
        .orderBy(desc("n"))
        .take(_MAX_HEAVY_KEYS)
    )

    def build_key_predicate(key_rows: Sequence[Row]) -> str | None:
        return (
            f"({key_hash} IN ({listed(f'{key.key_hash}L' for key in key_rows)}))"
            if key_rows
            else None
        )

    if not heavy_keys:
        return Skew()
    heavy_in_part = build_key_predicate(
        [key for key in heavy_keys if key.n_in_part >= min_samples]
    )
    return Skew(
        build_key_predicate(heavy_keys),
        heavy_keys[0].n / fraction,
        max(key.span for key in heavy_keys),
        heavy_in_part,
    )


def get_skew(df: DataFrame, panel: Panel) -> Skew:
    return panel.skew or measure_skew(df, panel.keys, panel.position)


def with_measured_skew(df: DataFrame, panel: Panel = DISKS) -> Panel:
    """Return `panel` with the skew statistics of `df`, for reuse by all job steps that process `df` or a subset of it."""
    return replace(panel, skew=get_skew(df, panel))


def apply_with_skew_split(
    df: DataFrame,
    transform: Callable[[DataFrame, Panel], DataFrame],
    panel: Panel = DISKS,
) -> DataFrame:
    """Apply `transform` separately to non-skewed entities and a materialized copy of the skewed ones, then union them.

    Non-skewed entities then need one shuffle regardless of how many windows the transform uses, and the multiple passes
    required for skewed entities scan only their rows.
    """
    panel = with_measured_skew(df, panel)
    if panel.skew.heavy is None:
        return transform(df, panel)
    non_skewed_df = transform(
        df.filter(f"NOT {panel.skew.heavy}"), replace(panel, skew=Skew())
    )
    return non_skewed_df.unionByName(
        transform(materialize(df.filter(panel.skew.heavy)), panel)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "row_id",
    sized_like: DataFrame | None = None,
    broadcast_bytes: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key; `how` is left, inner, left_semi or left_anti.

    `lookup_df` is broadcast if its size is at most `broadcast_bytes`, which defaults to the session's broadcast
    threshold. Otherwise a sort-merge join is used: heavy keys are salted by the `spread_by` column, and only their lookup
    rows are replicated per salt. Skew is measured on `sized_like` if given, otherwise on `df`. The size check scans
    `lookup_df` an extra time, so materialize it if it is expensive to compute.

    Spark sizes shuffle join tasks by compressed bytes. If rows are much larger in memory, set `n_tasks` to request a
    minimum number of tasks.
    """

    def sort_merge_join(
        left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        if n_tasks:
            left_df = left_df.repartition(n_tasks, *join_keys)
            right_df = right_df.repartition(n_tasks, *join_keys)
        return left_df.join(right_df.hint("merge"), list(join_keys), how)

    if _size_in_bytes(lookup_df) <= (
        broadcast_bytes or settings.get_broadcast_threshold(df.sparkSession)
    ):
        return df.join(broadcast(lookup_df), list(keys), how)
    heavy_predicate = heavy_key_predicate(
        df if sized_like is None else sized_like, keys
    )
    if heavy_predicate is None:
        return sort_merge_join(df, lookup_df, keys)
    n_salts = min(
        _SALTS_PER_PARTITION * settings.get_shuffle_partitions(df.sparkSession),
        _MAX_SALTS,
    )
    salted_df = df.selectExpr(
        "*", f"if({heavy_predicate}, pmod(hash({spread_by}), {n_salts}), 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, if({heavy_predicate}, {n_salts - 1}, 0))) AS _salt"
    )
    return sort_merge_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def _size_in_bytes(df: DataFrame) -> int:
    row_size = " + ".join(
        _value_size(quoted(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def _value_size(value: str, data_type: DataType) -> str:
    """Build SQL that estimates the uncompressed in-memory size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_size(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _value_size("element", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (so_far, element) -> so_far + {element_size}), 8)"
    return "8"
