"""Risk scoring for readings. Functions return each reading's identity columns and its score, usually as `pred`."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from spindlecast.functions.columns import listed
from spindlecast.models.ensemble import TreeEnsemble
from spindlecast.models.inputs import ChangeInputs, HistoryInputs
from spindlecast.operators.changes import with_previous_values
from spindlecast.operators.delivered import with_previous_delivered
from spindlecast.operators.disks import with_age
from spindlecast.operators.skew import apply_with_skew_split
from spindlecast.operators.trailing import with_trailing_for_split
from spindlecast.panel import DISKS, Panel
from spindlecast.period import Period
from spindlecast.plans.history_tables import scored_set_with_history
from spindlecast.plans.training_set import build_change_features
from spindlecast.smart import LOOKBACK_DAYS, SCORED_TEST_SET, THRESHOLD_MODELS
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.tables import DatePartitionedTable

# A callable that loads readings for the requested metrics and period, such as `Fleet.logs` or `Fleet.daily`.
ReadingSource = Callable[[Sequence[str], Period | None], DataFrame]


def build_forest_inputs(
    source: ReadingSource,
    input_names: Sequence[str],
    period: Period | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build forest features for the readings in `period` (all if None), using `lookback_days` of history per disk."""
    inputs = ChangeInputs(input_names)
    if period is None:
        return build_change_features(
            source(inputs.metrics, None), inputs, lookback_days
        )
    readings = source(inputs.metrics, period.with_lead_in(lookback_days))
    return build_change_features(readings, inputs, lookback_days).filter(period.holds())


def score_with_forest(
    source: ReadingSource,
    forest: TreeEnsemble,
    period: Period | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Score readings using event-time history, which includes earlier readings regardless of when they arrived."""
    return forest.score(
        build_forest_inputs(source, forest.inputs, period, lookback_days),
        DISKS.identity,
    )


def score_with_forest_point_in_time(
    daily_df: DataFrame,
    forest: TreeEnsemble,
    period: Period,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Score the daily feed's on-time readings in `period`, using only files available as of each reading's date."""
    inputs = ChangeInputs(forest.inputs)
    lagged_df = with_previous_delivered(daily_df, inputs.metrics, period, lookback_days)
    return forest.score(inputs.derive(lagged_df, DISKS.identity), DISKS.identity)


def store_archive_scores(
    fleet: Fleet, forest: TreeEnsemble, location: str
) -> DataFrame:
    """Score every archived reading, write the scores to a date-partitioned table, and return that table."""
    scores = score_with_forest(fleet.logs, forest)
    table = DatePartitionedTable(fleet.spark, location)
    table.write(scores)
    return table.read(scores.schema)


def score_with_boosted_model(
    features_df: DataFrame, boosted: TreeEnsemble, first_seen: DataFrame
) -> DataFrame:
    """Score rows that have the model's metrics and trailing statistics, deriving disk age from `first_seen`."""
    return score_with_precomputed_age(with_age(features_df, first_seen), boosted)


def score_with_precomputed_age(
    features_df: DataFrame, boosted: TreeEnsemble
) -> DataFrame:
    """Score rows that already have `time_to_first`. Otherwise equivalent to `score_with_boosted_model`."""
    return boosted.score(
        HistoryInputs(boosted.inputs).derive(features_df, DISKS.identity),
        DISKS.identity,
    )


def _add_age_and_trailing_features(
    inputs: HistoryInputs,
    first_seen: DataFrame,
    only: str,
    rows: DataFrame,
    panel: Panel,
) -> DataFrame:
    """Add disk age and trailing window features, as a transform for `apply_with_skew_split`.

    Age is joined first, while the rows are still narrow, and the join shares the shuffle required by the windows.
    """
    return with_trailing_for_split(
        with_age(rows, first_seen), inputs.trailing, panel, only
    )


def score_archive_with_boosted_model(
    fleet: Fleet, boosted: TreeEnsemble, first_seen: DataFrame, period: Period
) -> DataFrame:
    """Score the archived readings in `period` with the boosted model."""
    inputs = HistoryInputs(boosted.inputs)
    readings = fleet.logs(inputs.metrics, period.with_lead_in(inputs.lead_in_days))
    features_df = apply_with_skew_split(
        readings,
        partial(_add_age_and_trailing_features, inputs, first_seen, period.holds()),
    )
    return score_with_precomputed_age(features_df, boosted)


def score_archive_with_both_models(
    fleet: Fleet,
    forest: TreeEnsemble,
    boosted: TreeEnsemble,
    first_seen: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute `forest_pred` and `boosted_pred` for archived readings in `period`, sharing one window shuffle."""
    change_inputs = ChangeInputs(forest.inputs)
    history_inputs = HistoryInputs(boosted.inputs)
    metrics = list(dict.fromkeys([*change_inputs.metrics, *history_inputs.metrics]))

    def add_history_features(rows: DataFrame, panel: Panel) -> DataFrame:
        lagged_df = with_previous_values(
            rows, change_inputs.metrics, LOOKBACK_DAYS, panel
        )
        return _add_age_and_trailing_features(
            history_inputs, first_seen, period.holds(), lagged_df, panel
        )

    readings = fleet.logs(
        metrics, period.with_lead_in(max(history_inputs.lead_in_days, LOOKBACK_DAYS))
    )
    features_df = apply_with_skew_split(readings, add_history_features)
    # The models define some same-named columns differently, so nest the forest's source columns in a struct.
    forest_columns = [
        column for name in change_inputs.metrics for column in (name, f"{name}_shift")
    ]
    inputs_df = history_inputs.derive(
        features_df,
        [f"struct({listed([*DISKS.identity, *forest_columns])}) AS reading"],
    )
    boosted_df = boosted.score(inputs_df, ["reading"], "boosted_pred").select(
        "reading.*", "boosted_pred"
    )
    passthrough_columns = [*DISKS.identity, "boosted_pred"]
    scored_df = forest.score(
        change_inputs.derive(boosted_df, passthrough_columns),
        passthrough_columns,
        "forest_pred",
    )
    return scored_df.select(*DISKS.identity, "forest_pred", "boosted_pred")


def score_test_set_with_boosted_model(
    fleet: Fleet,
    boosted: TreeEnsemble,
    first_seen: DataFrame,
    period: Period,
    test_set: str = SCORED_TEST_SET,
    disk_models: Sequence[int] = THRESHOLD_MODELS,
) -> DataFrame:
    """Score a test set's readings for `period` and `disk_models`, using the test set and the archive as history."""
    inputs = HistoryInputs(boosted.inputs)
    readings = scored_set_with_history(
        fleet, inputs.metrics, period, test_set, inputs.lead_in_days
    )
    filtered_df = readings.filter(f"model IN ({listed(disk_models)})")
    features_df = apply_with_skew_split(
        filtered_df,
        partial(_add_age_and_trailing_features, inputs, first_seen, "to_score"),
    )
    return score_with_precomputed_age(features_df, boosted)
