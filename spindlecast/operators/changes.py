"""Lag features: previous values, forward fill, differences and change rates.

The previous value of a metric `x` is stored in `x_shift`. The `with_previous_*` operators differ in which earlier rows
they consider; `fill_from_previous` and `with_changes` accept the output of any of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spindlecast.functions.columns import add_columns, listed
from spindlecast.functions.metrics import change_rate
from spindlecast.operators.carry import last_before, last_row_and_value_before
from spindlecast.operators.skew import get_skew
from spindlecast.panel import DISKS, Panel


def with_previous_row(
    rows: DataFrame, columns: Sequence[str], panel: Panel = DISKS
) -> DataFrame:
    """Add `x_shift`: the value from the entity's previous row, regardless of its age and even if it is null."""
    row_struct = {"_previous": f"struct({listed(columns)})"}
    lagged = last_before(
        rows, row_struct, panel.keys, panel.order, get_skew(rows, panel)
    )
    return add_columns(
        lagged, {f"{name}_shift": f"_previous.{name}" for name in columns}
    ).drop("_previous")


def with_previous_values(
    rows: DataFrame,
    metrics: Sequence[str],
    lookback_days: int | None = None,
    panel: Panel = DISKS,
) -> DataFrame:
    """Add `x_shift`: the last non-null value before the current row, optionally limited to `lookback_days`."""
    value_exprs = {f"{name}_shift": name for name in metrics}
    skew = get_skew(rows, panel)
    if lookback_days is None:
        return last_before(rows, value_exprs, panel.keys, panel.order, skew)
    day_exprs = {
        f"_{name}_day": f"if({name} IS NULL, NULL, {panel.day})" for name in metrics
    }
    unexpired = {
        f"{name}_shift": f"if(datediff({panel.day}, _{name}_day) <= {lookback_days}, {name}_shift, NULL)"
        for name in metrics
    }
    return add_columns(
        last_before(rows, value_exprs | day_exprs, panel.keys, panel.order, skew),
        unexpired,
    ).drop(*day_exprs)


def fill_from_previous(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Fill nulls in each metric `x` with `x_shift`."""
    return add_columns(
        rows, {name: f"coalesce({name}, {name}_shift)" for name in metrics}
    )


def forward_fill(
    rows: DataFrame, metrics: Sequence[str], panel: Panel = DISKS
) -> DataFrame:
    """Forward-fill each metric with its last non-null value. Leading nulls are preserved."""
    return fill_from_previous(
        with_previous_values(rows, metrics, panel=panel), metrics
    ).select(*rows.columns)


def with_changes(
    rows: DataFrame, metrics: Sequence[str], rate_cap: float | None = 1.0
) -> DataFrame:
    """Fill `x` from `x_shift` and add `x_diff` and `x_diff_rate`. A missing reading counts as no change."""
    diff_exprs = {f"{name}_diff": f"{name} - {name}_shift" for name in metrics}
    rate_exprs = {
        f"{name}_diff_rate": change_rate(name, f"{name}_shift", rate_cap)
        for name in metrics
    }
    return add_columns(fill_from_previous(rows, metrics), diff_exprs | rate_exprs)


def with_acceleration(
    rows: DataFrame, metrics: Sequence[str], panel: Panel = DISKS
) -> DataFrame:
    """Add the difference `x_diff`, the previous difference `x_diff_shift` and their signed ratio `x_diff_ratio`.

    A missing reading counts as no change.
    """
    lag_cols = {x: (f"_{x}_before", f"_{x}_previous") for x in metrics}
    exprs = {}
    for x, (before_previous, previous) in lag_cols.items():
        last_value = f"coalesce({previous}, {before_previous})"
        diff = f"coalesce({x}, {last_value}) - {last_value}"
        prev_diff = f"{last_value} - {before_previous}"
        exprs |= {
            f"{x}_diff": diff,
            f"{x}_diff_shift": prev_diff,
            f"{x}_diff_ratio": f"try_divide({diff}, {prev_diff})",
        }
    lagged = last_row_and_value_before(
        rows, lag_cols, panel.keys, panel.order, get_skew(rows, panel)
    )
    return add_columns(lagged, exprs).drop(
        *(name for names in lag_cols.values() for name in names)
    )
