"""Select the change-rate features that correlate with failure, and train the forest on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spindlecast.models.ensemble import FOREST
from spindlecast.models.inputs import FOREST_INPUTS, ChangeInputs
from spindlecast.models.training import ForestSettings
from spindlecast.operators.changes import with_changes, with_previous_values
from spindlecast.operators.failures import screen_by_correlation
from spindlecast.operators.labels import label_by_first_fault
from spindlecast.period import Period
from spindlecast.plans.forest_training import TrainedModel, train_and_validate
from spindlecast.plans.training_set import build_training_set
from spindlecast.smart import (
    FOREST_TRAINING,
    FOREST_VALIDATION,
    MIN_CORRELATION,
    UNUSED_METRICS,
    get_metric_columns,
)
from spindlecast.sources import files
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.model_store import load_feature_lists, save_feature_lists
from spindlecast.sources.tables import write_table

_RATE_SUFFIX = "_diff_rate"


@dataclass(frozen=True)
class ScreenedForest:
    """The selected change-rate features, sorted by name, and the forest trained with them."""

    rates: list[str]
    trained: TrainedModel


def screen_change_rates(
    readings: DataFrame, faults: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Apply `screen_by_correlation` to the change rate of every metric in `readings`."""
    metrics = get_metric_columns(readings.columns)
    labelled_df = label_by_first_fault(
        with_changes(with_previous_values(readings, metrics), metrics), faults
    )
    return screen_by_correlation(
        labelled_df, [name + _RATE_SUFFIX for name in metrics], min_correlation
    )


def train_screened_forest(
    fleet: Fleet,
    location: str,
    input_names: Sequence[str] = FOREST_INPUTS,
    training: Period = FOREST_TRAINING,
    validation: Period = FOREST_VALIDATION,
    min_correlation: float = MIN_CORRELATION,
    settings: ForestSettings = ForestSettings(),
) -> ScreenedForest:
    """Train on `input_names`, replacing the change rates with those selected by correlation in the training period.

    Writes the screening results (`screen`), feature lists (`features`) and usual training outputs under `location`.
    """
    screening_df = screen_change_rates(
        fleet.logs(period=training).drop(*UNUSED_METRICS),
        fleet.faults(),
        min_correlation,
    )
    rates = sorted(
        row.feature
        for row in write_table(screening_df, files.join(location, "screen")).collect()
        if row.selected
    )
    selected_features = [
        *(name for name in input_names if not name.endswith(_RATE_SUFFIX)),
        *rates,
    ]
    features_path = files.join(location, "features")
    save_feature_lists(
        fleet.spark,
        features_path,
        FOREST,
        ChangeInputs(selected_features).metrics,
        selected_features,
    )
    feature_lists = load_feature_lists(fleet.spark, features_path, FOREST)
    tables = build_training_set(
        fleet, location, feature_lists.inputs, training, validation
    )
    return ScreenedForest(rates, train_and_validate(tables, location, settings))
