"""Skew-aware window operations that carry values forward within each key's series.

A normal key uses one window partition. A hot key is split into chunks of bounded size, each a separate partition that
starts with seed rows holding the state of the preceding chunks. In both cases the rows are shuffled and sorted once.
In all functions, the last column of `order` must be the unique row position.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spindlecast import settings
from spindlecast.functions.columns import (
    add_columns,
    aggregate,
    array_of,
    listed,
    named,
    quoted,
)
from spindlecast.panel import Skew
from spindlecast.sources.scratch import materialize

Outputs = Mapping[str, Sequence[str]]

# A single task may always process this many chunk summaries, regardless of the configured chunk size.
_FEWEST_SUMMARIES = 1000


@dataclass(frozen=True)
class _CarryState:
    """SQL templates for the one or two state rows that summarize a range of column `{x}` for subsequent rows.

    `of_chunk` aggregates a chunk into the state values, and `before_row` computes them over all preceding rows.
    """

    of_chunk: Sequence[str]
    before_row: Sequence[str]


_LAST_VALUE = _CarryState(
    of_chunk=["max_by({x}, if({x} IS NULL, NULL, {position}))"],
    before_row=[
        "last({x}, true) OVER ({series} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ],
)
_LAST_ROW_AND_VALUE = _CarryState(
    of_chunk=[
        "array_max(filter(collect_list(if({x} IS NULL, NULL, struct({position} AS place, {x} AS value))),"
        " one -> one.place < max({position}))).value",
        "max_by({x}, {position})",
    ],
    before_row=[
        "last({x}, true) OVER ({series} ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)",
        "lag({x}) OVER ({series})",
    ],
)


def last_before(
    rows: DataFrame,
    exprs: Mapping[str, str],
    keys: Sequence[str],
    order: Sequence[str],
    skew: Skew,
) -> DataFrame:
    """Add the last non-null value of each expression in `exprs` over the preceding rows with the same key."""
    columns = rows.columns
    temp_cols = {
        f"_for_{name}": expr for name, expr in exprs.items() if expr not in columns
    }
    outputs = {
        expr if expr in columns else f"_for_{name}": [name]
        for name, expr in exprs.items()
    }
    source_df = add_columns(rows, temp_cols) if temp_cols else rows
    result_df = _carry(
        source_df,
        outputs,
        _LAST_VALUE,
        keys,
        order,
        skew,
        settings.get_chunk_rows(rows.sparkSession),
    )
    return result_df.drop(*temp_cols)


def last_row_and_value_before(
    rows: DataFrame,
    outputs: Outputs,
    keys: Sequence[str],
    order: Sequence[str],
    skew: Skew,
) -> DataFrame:
    """Add two `outputs` per column: its last non-null value before the previous row, and its value on that row."""
    return _carry(
        rows,
        outputs,
        _LAST_ROW_AND_VALUE,
        keys,
        order,
        skew,
        settings.get_chunk_rows(rows.sparkSession),
    )


def _carry(
    rows: DataFrame,
    outputs: Outputs,
    memory: _CarryState,
    keys: Sequence[str],
    order: Sequence[str],
    skew: Skew,
    size: int,
) -> DataFrame:
    *order_prefix, position = order

    def render_exprs(templates: Sequence[str], **fields: str) -> dict[str, str]:
        return {
            name: sql.format(x=x, **fields)
            for x in outputs
            for name, sql in zip(outputs[x], templates)
        }

    def apply_windows(
        df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        window_exprs = render_exprs(
            memory.before_row,
            series=f"PARTITION BY {listed(keys)} ORDER BY {listed(order)}",
        )
        return df.selectExpr(*map(quoted, rows.columns), *named(window_exprs))

    if skew.heavy is None:
        return apply_windows(rows, keys, order)

    bucket_exprs = zip(order, [*order_prefix, f"{position} DIV {size}"])
    chunk_cols = {
        f"_{name}_chunk": f"if({skew.heavy}, {expr}, NULL)"
        for name, expr in bucket_exprs
    }
    chunked = add_columns(rows, chunk_cols)
    chunk_keys = [*keys, *chunk_cols]
    n_slots = len(memory.of_chunk)
    slot = f"_{position}_slot"
    summary_position = f"_{position}_place"

    def explode_states(states: DataFrame) -> DataFrame:
        state_rows = (
            {slot: str(i)} | {x: names[i] for x, names in outputs.items()}
            for i in range(n_slots)
        )
        structs = (f"struct({listed(named(row))})" for row in state_rows)
        return states.selectExpr(*chunk_keys, f"inline({array_of(structs)})")

    # The chunk summaries form their own series. Sparse positions can make it long, so it may be chunked recursively.
    *chunk_prefix, chunk_id = chunk_cols
    end_states = aggregate(
        chunked.filter(skew.heavy),
        chunk_keys,
        render_exprs(memory.of_chunk, position=position),
    )
    summaries = explode_states(end_states).selectExpr(
        "*", f"{chunk_id} * {n_slots} + {slot} AS {summary_position}"
    )
    span = skew.position_span / size * n_slots
    next_size = max(size, _FEWEST_SUMMARIES)
    next_skew = Skew()
    if (n_summaries := min(span, skew.n_rows * n_slots)) > next_size:
        summaries = materialize(summaries)
        next_skew = Skew("true", n_summaries, span)
    start_states = _carry(
        summaries,
        outputs,
        memory,
        keys,
        [*chunk_prefix, summary_position],
        next_skew,
        next_size,
    )

    # Seed rows have a null day and position, so they sort first in each chunk.
    seeded = chunked.unionByName(
        explode_states(start_states.filter(f"{slot} = 0")), allowMissingColumns=True
    )
    return apply_windows(seeded, chunk_keys, [*order, slot]).filter(
        f"{position} IS NOT NULL"
    )
