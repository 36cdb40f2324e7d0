"""Unsupervised anomaly detection for fleets or disk models with too few fault records to train on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spindlecast.models.anomaly import RarityModel
from spindlecast.models.inputs import FOREST_INPUTS, ChangeInputs
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.plans.training_set import build_features_with_full_history
from spindlecast.smart import ERROR_COUNTERS, FOREST_TRAINING, FOREST_VALIDATION
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.scratch import materialize


def score_by_rarity(
    fleet: Fleet,
    input_names: Sequence[str] = FOREST_INPUTS,
    training_period: Period = FOREST_TRAINING,
    scoring_period: Period = FOREST_VALIDATION,
) -> DataFrame:
    """Fit a rarity model on `training_period` and compute an `anomaly_score` for each reading in `scoring_period`.

    Only inputs derived from error counters are used, since an unusual age or workload does not indicate failure.
    """
    metrics_by_input = {name: set(ChangeInputs([name]).metrics) for name in input_names}
    inputs = ChangeInputs(
        [
            name
            for name in input_names
            if metrics_by_input[name] and metrics_by_input[name] <= set(ERROR_COUNTERS)
        ]
    )
    if not inputs.names:
        raise ValueError("none of the inputs derives from an error counter")
    features_df = materialize(
        build_features_with_full_history(
            fleet, inputs, Period.spanning(training_period, scoring_period)
        )
    )
    model = RarityModel.fit(features_df.filter(training_period.holds()), inputs.names)
    return model.score(features_df.filter(scoring_period.holds()), DISKS.identity)
