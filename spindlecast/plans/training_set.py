"""Build the forest's labelled training and validation tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from spindlecast.functions.labels import is_trainable
from spindlecast.models.inputs import FOREST_INPUTS, ChangeInputs
from spindlecast.operators.changes import with_previous_values
from spindlecast.operators.labels import drop_last_watched, label_by_record
from spindlecast.operators.skew import with_measured_skew
from spindlecast.panel import DISKS, Panel
from spindlecast.parallel import map_in_parallel
from spindlecast.period import Period
from spindlecast.smart import FOREST_TRAINING, FOREST_VALIDATION
from spindlecast.sources import files
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.tables import write_table


@dataclass(frozen=True)
class TrainingSet:
    """Stored training and validation tables with one row per (reading, fault record) pair.

    Each row has the reading's identity columns, `tag`, `label` and the features in `inputs`.
    """

    inputs: ChangeInputs
    train: DataFrame
    validation_pairs: DataFrame

    @property
    def validation(self) -> DataFrame:
        """One row per validation reading, labelled by its disk's earliest fault."""
        return self.validation_pairs.filter("fault_no <= 1")


def build_change_features(
    readings: DataFrame,
    inputs: ChangeInputs,
    lookback_days: int | None = None,
    panel: Panel = DISKS,
) -> DataFrame:
    """Return each reading's identity columns and forest features, using its disk's history within `readings`."""
    return inputs.derive(
        with_previous_values(readings, inputs.metrics, lookback_days, panel),
        DISKS.identity,
    )


def build_features_with_full_history(
    fleet: Fleet, inputs: ChangeInputs, period: Period
) -> DataFrame:
    """Build features for the archived readings in `period`, with an unbounded lookback over each disk's history."""
    return build_change_features(
        fleet.logs(inputs.metrics, Period(date.min, period.end)), inputs
    ).filter(period.holds())


def build_training_set(
    fleet: Fleet,
    location: str,
    input_names: Sequence[str] = FOREST_INPUTS,
    training: Period = FOREST_TRAINING,
    validation: Period = FOREST_VALIDATION,
) -> TrainingSet:
    """Write the `train` and `validation` tables under `location`. Each uses history from its own period only.

    The training split drops ambiguous negatives, then the fault types excluded from training. The order matters
    because the first step depends on row counts. The validation split keeps every row.
    """
    if training.overlap(validation):
        raise ValueError(
            f"the training period {training} overlaps the validation period {validation}"
        )
    inputs = ChangeInputs(input_names)
    panel = with_measured_skew(fleet.logs((), Period.spanning(training, validation)))

    def write_split(split: str) -> DataFrame:
        if split == "train":
            return write_table(
                training_rows(fleet, inputs, training, panel),
                files.join(location, split),
            )
        labelled_df = _build_labelled_features(fleet, inputs, validation, panel)
        return write_table(labelled_df.drop("fault_time"), files.join(location, split))

    return TrainingSet(
        inputs, *map_in_parallel(fleet.spark, write_split, ["train", "validation"])
    )


def training_rows(
    fleet: Fleet,
    inputs: ChangeInputs,
    period: Period = FOREST_TRAINING,
    panel: Panel = DISKS,
) -> DataFrame:
    """Return the rows of the `train` table, for jobs that do not need a validation split."""
    return (
        drop_last_watched(_build_labelled_features(fleet, inputs, period, panel))
        .filter(is_trainable())
        .drop("fault_time")
    )


def _build_labelled_features(
    fleet: Fleet, inputs: ChangeInputs, period: Period, panel: Panel
) -> DataFrame:
    return label_by_record(
        build_change_features(fleet.logs(inputs.metrics, period), inputs, panel=panel),
        fleet.faults(),
    )
