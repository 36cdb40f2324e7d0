"""Unsupervised anomaly detection with the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).

Normal fleet behaviour is modelled as one histogram per feature, and a reading scores higher when its values fall
into rare bins. Bin edges are powers of two because error counters span many orders of magnitude. Fixed edges also
determine the model size in advance and allow fitting in a single aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spindlecast.functions.columns import aggregate, array_of
from spindlecast.smart import MISSING_FILL_VALUE

# Bin 0 holds zero and negative values; the others double in width from 2^-16 up to 2^47.
_N_BINS, _SMALLEST_EXPONENT = 65, -16


def _bin(value: str) -> str:
    """Build a SQL expression for a feature's bin index, which is null if the value is missing."""
    log_bin = f"int(least(greatest(floor(log2({value})) + {1 - _SMALLEST_EXPONENT}, 1), {_N_BINS - 1}))"
    return f"CASE WHEN {value} > 0 THEN {log_bin} WHEN {value} != {MISSING_FILL_VALUE}D THEN 0 END"


@dataclass(frozen=True)
class RarityModel:
    """HBOS model. `surprise` holds each feature's per-bin outlier scores, log(max bin count / bin count)."""

    surprise: dict[str, tuple[float, ...]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> RarityModel:
        bins = df.selectExpr(
            f"posexplode({array_of(map(_bin, features))}) AS (input_no, bin)"
        ).filter("bin IS NOT NULL")
        # Add-one smoothing gives bins unseen in training a high but finite score.
        counts = [[1] * _N_BINS for _ in features]
        for feature_index, bin_index, n in aggregate(
            bins, ["input_no", "bin"], {"n": "count(*)"}
        ).collect():
            counts[feature_index][bin_index] += n
        return cls(
            {
                name: tuple(math.log(max(hist) / n) for n in hist)
                for name, hist in zip(features, counts)
            }
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and `anomaly_score`, the sum of the per-feature scores. Missing values contribute 0."""
        # In ANSI mode Spark treats `array[index]` as non-null even for a null index, and would drop the coalesce.
        terms = (
            f"coalesce(get({array_of(f'{value!r}D' for value in bin_scores)}, {_bin(name)}), 0D)"
            for name, bin_scores in self.surprise.items()
        )
        return df.selectExpr(*keep_cols, f"{' + '.join(terms)} AS anomaly_score")
