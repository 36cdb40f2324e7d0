"""Model selection with out-of-time validation. Random folds would leak a disk's future readings into training."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spindlecast.models.ensemble import BOOSTED, TreeEnsemble
from spindlecast.models.growth import roc_auc_by_tree_count
from spindlecast.models.histograms import SharedGrowth
from spindlecast.models.inputs import FOREST_INPUTS, ChangeInputs, HistoryInputs
from spindlecast.models.training import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_forest,
    training_matrix,
)
from spindlecast.operators.disks import with_age
from spindlecast.operators.labels import label_by_first_fault
from spindlecast.operators.ranking import with_blended_score
from spindlecast.operators.roc import overall_roc_area
from spindlecast.parallel import map_in_parallel
from spindlecast.period import Period
from spindlecast.plans.boosted_training import BoostedRun
from spindlecast.plans.forest_training import LABELLED, fit_on, save_with_scores
from spindlecast.plans.history_tables import archive_features
from spindlecast.plans.reports import report_roc_area
from spindlecast.plans.training_set import TrainingSet, build_features_with_full_history
from spindlecast.smart import BOOSTED_VALIDATION, HORIZON_DAYS
from spindlecast.sources import files
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.model_store import save_feature_lists
from spindlecast.sources.scratch import materialize, temporary_tables
from spindlecast.sources.tables import create_small_df, write_table
from spindlecast.sources.telemetry import union_by_name

log = logging.getLogger(__name__)

Candidate = TypeVar("Candidate", int, str)

# Feature elimination refits many times and only needs a feature ranking, so a small forest is sufficient.
SCREENING_FOREST = ForestSettings(n_trees=40, max_depth=6, input_share=0.3)


def select_best_candidate(aucs: Mapping[Candidate, float | None]) -> Candidate | None:
    """Return the candidate with the highest ROC AUC (the smallest on ties), or None if none has an AUC."""
    evaluated = [candidate for candidate, auc in aucs.items() if auc is not None]
    return min(
        evaluated, key=lambda candidate: (-aucs[candidate], candidate), default=None
    )


def choose_forest_size(
    tables: TrainingSet, location: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a forest and save it truncated to the tree count with the best validation AUC. Return one row per count."""
    forest = fit_on(tables, settings).model
    aucs = dict(enumerate(roc_auc_by_tree_count(forest, tables.validation), 1))
    best_size = select_best_candidate(aucs) or len(forest.trees)
    scores = save_with_scores(forest.first(best_size), tables.validation, location)
    n_validation, n_positive = scores.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    return create_small_df(
        scores.sparkSession,
        [
            (size, n_validation, n_positive, auc, size == best_size)
            for size, auc in aucs.items()
        ],
        "n_trees int, n_validation bigint, n_positive bigint, auc double, chosen boolean",
    )


def choose_forest_depth(
    tables: TrainingSet,
    location: str,
    depths: Sequence[int] = (4, 6, 8, 10),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest per maximum depth and save the one with the best validation AUC. Return one row per depth."""
    spark = tables.train.sparkSession
    shared = SharedGrowth()
    depths_desc = sorted(depths, reverse=True)
    with training_matrix(
        tables.train, tables.inputs.names, tables.inputs.metrics
    ) as matrix, temporary_tables():

        def fit_at_depth(depth: int) -> TreeEnsemble:
            return fit_forest(
                matrix, replace(settings, max_depth=depth), shared=shared
            ).model

        fitted = (
            map(fit_at_depth, depths_desc)
            if matrix.is_large
            else map_in_parallel(spark, fit_at_depth, depths_desc)
        )
        forests = dict(zip(depths_desc, fitted))
    aucs, scored_dfs = {}, []
    for name, df in {"train": tables.train, "validation": tables.validation}.items():
        score_columns = {
            f"{name}_{depth}": forest.score_column()
            for depth, forest in forests.items()
        }
        aucs |= dict.fromkeys(score_columns)
        wide_df = df.select(
            "label", *(score.alias(split) for split, score in score_columns.items())
        )
        scored_dfs.append(
            wide_df.unpivot("label", list(score_columns), "split", "pred")
        )
    aucs |= report_roc_area(union_by_name(scored_dfs), "split", location)
    best_depth = select_best_candidate(
        {depth: aucs[f"validation_{depth}"] for depth in depths}
    ) or min(depths)
    n_validation = save_with_scores(
        forests[best_depth], tables.validation, location
    ).count()
    return create_small_df(
        spark,
        [
            (
                depth,
                matrix.n_rows,
                n_validation,
                aucs[f"train_{depth}"],
                aucs[f"validation_{depth}"],
                depth == best_depth,
            )
            for depth in depths
        ],
        "max_depth int, n_train bigint, n_validation bigint, train_auc double, validation_auc double, chosen boolean",
    )


def compare_learners(
    tables: TrainingSet,
    location: str,
    forest_settings: ForestSettings = ForestSettings(),
    boosting_settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare a forest, a boosted model trained on the same rows, and the blend of their daily ranks.

    Returns one row per learner and writes the `validation_scores` table with one score column per learner.
    """
    with training_matrix(
        tables.train, tables.inputs.names, tables.inputs.metrics
    ) as matrix:
        fit_tasks = [
            partial(fit_forest, matrix, forest_settings),
            partial(fit_boosted, matrix, boosting_settings),
        ]
        forest, boosted = map_in_parallel(
            tables.train.sparkSession, lambda fit: fit().model, fit_tasks
        )
    scored_df = boosted.score(
        forest.score(tables.validation, ["*"], "forest"),
        [*LABELLED, "forest"],
        "boosted",
    )
    blended_df = with_blended_score(materialize(scored_df), {"forest": 1, "boosted": 1})
    scores = write_table(blended_df, files.join(location, "validation_scores"))

    learners = ["forest", "boosted", "blend"]
    aucs = report_roc_area(
        scores.unpivot("label", learners, "learner", "pred"), "learner", location
    )
    best_learner = select_best_candidate(aucs) or min(learners)
    n_validation = scores.count()
    return create_small_df(
        scores.sparkSession,
        [
            (
                learner,
                matrix.n_rows,
                n_validation,
                aucs.get(learner),
                learner == best_learner,
            )
            for learner in learners
        ],
        "learner string, n_train bigint, n_validation bigint, auc double, is_best boolean",
    )


def rank_inputs(
    train_df: DataFrame,
    inputs: ChangeInputs,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank features by importance, defined as their share of the squared error reduction from the forest's splits."""
    with training_matrix(train_df, inputs.names, inputs.metrics) as matrix:
        importance = fit_forest(matrix, settings).importance
    ranked = sorted(
        enumerate(inputs.names, 1), key=lambda entry: (-importance[entry[1]], entry[0])
    )
    return create_small_df(
        train_df.sparkSession,
        [
            (seq_no, name, importance[name], rank)
            for rank, (seq_no, name) in enumerate(ranked, 1)
        ],
        "seq_no int, feature string, importance double, importance_rank int",
    )


def run_walk_forward_validation(
    fleet: Fleet,
    location: str,
    period: Period,
    input_names: Sequence[str] = FOREST_INPUTS,
    training_days: int = 90,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each month of `period` with a forest trained on a preceding window, and report the ROC AUC per month.

    Training ends a full prediction horizon before the month, so every training label was known when the month began.
    """
    inputs = ChangeInputs(input_names)
    months = period.months()

    def get_training_period(month: Period) -> Period:
        last_day = month.start - timedelta(HORIZON_DAYS + 1)
        return Period(last_day, last_day).with_lead_in(training_days - 1)

    full_period = Period.spanning(get_training_period(months[0]), months[-1])
    df = materialize(
        label_by_first_fault(
            build_features_with_full_history(fleet, inputs, full_period), fleet.faults()
        )
    )

    def score_month(month: Period) -> DataFrame:
        month_df = df.filter(month.holds())
        with training_matrix(
            df.filter(get_training_period(month).holds()), inputs.names, inputs.metrics
        ) as matrix:
            if matrix.n_rows:
                scored_df = fit_forest(matrix, settings).model.score(month_df, LABELLED)
            else:
                scored_df = month_df.selectExpr(*LABELLED, "double(NULL) AS pred")
        return scored_df.withColumns(
            {
                "month_start": lit(month.start),
                "n_train": lit(matrix.n_rows).cast("bigint"),
            }
        )

    scores = write_table(
        union_by_name(map_in_parallel(fleet.spark, score_month, months)),
        files.join(location, "scores"),
    )
    report_roc_area(scores.filter("pred IS NOT NULL"), "month_start", location)
    return scores


def eliminate_features(
    run: BoostedRun,
    validation: Period = BOOSTED_VALIDATION,
    keep_fraction: float = 0.5,
    min_features: int = 10,
    tolerance: float = 0.005,
    settings: ForestSettings = SCREENING_FOREST,
) -> DataFrame:
    """Run recursive feature elimination for the boosted model and save the result as `selected` under `run.location`.

    Each step fits on the remaining features, computes the ROC AUC on `validation`, and keeps the top `keep_fraction`
    by importance. The smallest feature set within `tolerance` of the best AUC is selected. Returns one row per step
    and remaining feature, with the step's `n_features` and `validation_auc`.
    """
    fleet, feature_names = run.fleet, list(run.inputs.names)
    labelled_df = label_by_first_fault(
        with_age(archive_features(fleet, validation), run.first_seen), fleet.faults()
    )
    validation_df = materialize(run.inputs.derive(labelled_df, ["label"]))

    steps = []
    while True:
        with training_matrix(
            run.training_rows, feature_names, HistoryInputs(feature_names).metrics
        ) as matrix:
            fit = fit_forest(matrix, settings)
        auc = overall_roc_area(fit.model.score(validation_df, ["label"]))
        log.info("%d inputs give a validation ROC area of %s", len(feature_names), auc)
        steps.append((fit, auc))
        n_to_keep = math.floor(len(feature_names) * keep_fraction)
        if auc is None or not min_features <= n_to_keep < len(feature_names):
            break
        top_features = set(
            sorted(feature_names, key=fit.importance.get, reverse=True)[:n_to_keep]
        )
        feature_names = [name for name in feature_names if name in top_features]

    auc_threshold = max(auc or 0.0 for _, auc in steps) - tolerance
    selected = [fit for fit, auc in steps if (auc or 0.0) >= auc_threshold][-1]
    save_feature_lists(
        fleet.spark,
        files.join(run.location, "selected"),
        BOOSTED,
        selected.model.raw,
        selected.model.inputs,
    )
    return create_small_df(
        fleet.spark,
        [
            (step_no, len(fit.importance), auc, fit is selected, name, importance)
            for step_no, (fit, auc) in enumerate(steps, 1)
            for name, importance in fit.importance.items()
        ],
        "step_no int, n_features int, validation_auc double, selected boolean, feature string, importance double",
    )
