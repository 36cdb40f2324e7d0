"""Resolve a model's feature names to column expressions.

Each name encodes how the feature is derived, so scoring needs only the saved feature list and reads or computes only
the columns it requires. Training, batch scoring and streaming all use these two classes.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from spindlecast.functions.columns import named
from spindlecast.functions.metrics import change_rate, or_missing
from spindlecast.functions.usage import POWER_ON_DAYS, USAGE_FEATURES
from spindlecast.operators.changes import fill_from_previous
from spindlecast.operators.profile import select_families
from spindlecast.operators.trailing import TrailingStat, deviation_name, trailing
from spindlecast.smart import (
    DEVIATION_METRICS,
    LEVEL_METRICS,
    MEAN_METRICS,
    METRIC_PATTERN,
    MONTH_DAYS,
    MULTI_DAY_WINDOWS,
    RATE_METRICS,
    USED_METRICS,
    WINDOWS,
    is_metric,
)

FOREST_INPUTS = (
    "model",
    *LEVEL_METRICS,
    *(f"{name}_diff_rate" for name in RATE_METRICS),
    *USAGE_FEATURES,
)

# SMART attribute 1 (read error rate) is noisy from day to day, so the boosted model uses only its trailing means.
_NOISY = ("smart_1_", "smart_1raw")
BOOSTED_INPUTS = (
    *select_families(USED_METRICS, ["smart_"], _NOISY),
    "time_to_first",
    *select_families(
        (deviation_name(x, days) for x in DEVIATION_METRICS for days in WINDOWS),
        ["_diff"],
        _NOISY,
    ),
    *(mean.name for mean in trailing("mean", MEAN_METRICS, MULTI_DAY_WINDOWS)),
)


class UnknownInputError(ValueError):
    """Raised when a model lists a feature that cannot be derived."""


def _deduplicate(items: Iterable) -> list:
    return list(dict.fromkeys(items))


class ChangeInputs:
    """Forest features: forward-filled metrics, changes from the previous value, usage features and the disk model."""

    def __init__(self, names: Sequence[str]):
        self.names = tuple(names)
        self._formulas = {
            name: self._formula(name) for name in self.names if name != "model"
        }
        self.metrics = _deduplicate(
            re.findall(METRIC_PATTERN, " ".join(self._formulas.values()))
        )

    @staticmethod
    def _formula(name: str) -> str:
        if name == "smart_9raw":
            return POWER_ON_DAYS
        if is_metric(name):
            return name
        if name in USAGE_FEATURES:
            return USAGE_FEATURES[name]
        if match := re.fullmatch(f"({METRIC_PATTERN})_(shift|diff|diff_rate)", name):
            x, suffix = match.groups()
            return {
                "shift": name,
                "diff": f"{x} - {x}_shift",
                "diff_rate": change_rate(x, f"{x}_shift"),
            }[suffix]
        raise UnknownInputError(
            f"{name!r} is no metric, change of a metric or usage figure"
        )

    def derive(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and the features (-1 if missing). `df` needs `x` and `x_shift` for each of `metrics`."""
        exprs = {name: or_missing(formula) for name, formula in self._formulas.items()}
        return fill_from_previous(df, self.metrics).selectExpr(
            *_deduplicate([*keep_cols, "model"]), *named(exprs)
        )


class HistoryInputs:
    """Boosted model features: current metric values, trailing statistics, deviations and disk age."""

    def __init__(self, names: Sequence[str]):
        self.names = tuple(names)
        resolved = {name: self._resolve(name) for name in self.names}
        self._formulas = {name: formula for name, (formula, _) in resolved.items()}
        self.trailing = _deduplicate(stat for _, stat in resolved.values() if stat)
        self.metrics = _deduplicate(re.findall(METRIC_PATTERN, " ".join(self.names)))

    @staticmethod
    def _resolve(name: str) -> tuple[str, TrailingStat | None]:
        if is_metric(name) or name == "time_to_first":
            return name, None
        if match := re.fullmatch(
            f"({METRIC_PATTERN})_(mean|max|min|std)(?:_([1-9][0-9]*)_days)?", name
        ):
            stat = TrailingStat(match[1], match[2], int(match[3] or MONTH_DAYS))
            return stat.name, stat
        if match := re.fullmatch(f"({METRIC_PATTERN})_1_days", name):
            return name, TrailingStat(match[1], "mean", 1)
        if match := re.fullmatch(
            f"({METRIC_PATTERN})_(?:([1-9][0-9]*)_days|recent_month)_diff", name
        ):
            mean = TrailingStat(match[1], "mean", int(match[2] or MONTH_DAYS))
            return f"{mean.metric} - {mean.name}", mean
        raise UnknownInputError(
            f"{name!r} is no metric, trailing statistic, deviation or disk age"
        )

    @property
    def lead_in_days(self) -> int:
        """The number of days of history required to compute the features."""
        return max((stat.days for stat in self.trailing), default=0)

    def derive(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and the features. `df` needs the metrics, `trailing` statistics and `time_to_first`."""
        return df.selectExpr(*keep_cols, *named(self._formulas))
