import math
import random
from dataclasses import replace

import pyarrow as pa
import pytest

from spindlecast import settings
from spindlecast.models import ensemble, growth
from spindlecast.models.anomaly import RarityModel
from spindlecast.models.ensemble import BOOSTED, FOREST, LEAF, Tree, TreeEnsemble
from spindlecast.models.inputs import (
    BOOSTED_INPUTS,
    FOREST_INPUTS,
    ChangeInputs,
    HistoryInputs,
    UnknownInputError,
)
from spindlecast.sources.model_store import load_feature_lists, load_model, save_model
from tests.conftest import configured
from tests.rows import readings, create_series_df, collect_values

# Predicts 0.25 for x <= -1, 0.5 for -1 < x <= 2, and 1 for x > 2.
TREE = Tree(
    ["x", "x", "", "", ""],
    [2, -1, 0, 0, 0],
    [1, 3, LEAF, LEAF, LEAF],
    [2, 4, LEAF, LEAF, LEAF],
    [0, 0, 1, 0.25, 0.5],
)
INPUTS = ("signal", "noise", "constant")


@pytest.fixture(scope="module")
def planted(spark):
    rng, rows = random.Random(2), []
    for _ in range(600):
        label = int(rng.random() < 0.2)
        rows.append(
            (
                "a",
                "01-01",
                label,
                rng.gauss(2 * label),
                rng.choice([None, rng.random()]),
                1,
            )
        )
    return readings(
        spark, rows, "label int, signal double, noise double, constant double"
    )


def test_value_at_split_threshold_goes_left_and_null_is_imputed_as_minus_one(spark):
    df = create_series_df(spark, [("01-01", value) for value in (None, -1, 0, 2, 2.5)])
    forest = TreeEnsemble(FOREST, (TREE, Tree.constant(1)), ("x",), ())
    totals = [1.25, 1.25, 1.5, 1.5, 2]
    assert collect_values(forest.score(df, ["row_id"]), "pred") == [
        total / 2 for total in totals
    ]
    boosted_scores_df = replace(forest, kind=BOOSTED).score(df, ["row_id"])
    assert collect_values(boosted_scores_df, "pred") == pytest.approx(
        [1 / (1 + math.exp(-total)) for total in totals]
    )


@pytest.mark.parametrize("most_masked_nodes", [0, 2_047])
def test_mask_and_traversal_scoring_match_reference_implementation(
    monkeypatch, most_masked_nodes
):
    rng = random.Random(5)
    values = [-math.inf, -1.0, 0.0, 0.5, 2.0, math.inf]

    def make_random_tree(max_depth):
        nodes, depths = [], [0]
        for depth in depths:
            if depth == max_depth or (depth and rng.random() < 0.2):
                nodes.append(("", 0.0, LEAF, LEAF, rng.random()))
            else:
                nodes.append(
                    (
                        rng.choice(INPUTS),
                        rng.choice(values),
                        len(depths),
                        len(depths) + 1,
                        rng.random(),
                    )
                )
                depths += [depth + 1] * 2
        return Tree(*map(list, zip(*nodes)))

    def predict_row(tree, row, node=0):
        if tree.left_child[node] == LEAF:
            return tree.node_value[node]
        goes_left = row[INPUTS.index(tree.split_feature[node])] <= tree.threshold[node]
        return predict_row(
            tree, row, (tree.left_child if goes_left else tree.right_child)[node]
        )

    monkeypatch.setattr(ensemble, "_MOST_MASKED_NODES", most_masked_nodes)
    trees = tuple(make_random_tree(max_depth) for max_depth in (10, 0, 1, 3, 8, 9))
    rows, expected = [rng.choices([*values, math.nan], k=3) for _ in range(1001)], [
        0.0
    ] * 1001
    running_totals = TreeEnsemble(FOREST, trees, INPUTS, ()).running_totals()
    for tree, totals in zip(trees, running_totals(pa.array(rows)), strict=True):
        expected = [
            total + predict_row(tree, row) for total, row in zip(expected, rows)
        ]
        assert totals.tolist() == expected


def test_model_save_and_load_round_trip(spark, tiny_folder, tmp_path):
    boosted = load_model(spark, tiny_folder, BOOSTED)
    save_model(spark, str(tmp_path), boosted)
    assert load_model(spark, str(tmp_path), BOOSTED) == boosted
    with pytest.raises(ValueError, match="no inputs"):
        load_model(spark, str(tmp_path), FOREST)


def test_default_inputs_match_saved_model_features(spark, tiny_folder):
    forest_features, boosted_features = (
        load_feature_lists(spark, tiny_folder, kind) for kind in (FOREST, BOOSTED)
    )
    assert (
        tuple(ChangeInputs(FOREST_INPUTS).metrics),
        FOREST_INPUTS,
    ) == forest_features
    assert sorted(BOOSTED_INPUTS) == sorted(boosted_features.inputs)
    assert sorted(HistoryInputs(BOOSTED_INPUTS).metrics) == sorted(boosted_features.raw)


def test_rejects_unsupported_input_features():
    for name in ("humidity", "smart_5raw_mean", "smart_5raw; --"):
        with pytest.raises(UnknownInputError):
            ChangeInputs(["model", name])
    for name in ("humidity", "smart_5raw_diff_rate", "smart_5raw_mean_0_days"):
        with pytest.raises(UnknownInputError):
            HistoryInputs([name])
    with pytest.raises(ValueError, match="input list lacks"):
        TreeEnsemble(FOREST, (TREE,), ("y",), ())


def test_anomaly_score_is_high_for_rare_values_and_zero_for_missing(spark):
    model = RarityModel.fit(
        create_series_df(spark, [("01-01", value) for value in [0] * 50 + [1] * 5]),
        ["x"],
    )
    test_df = create_series_df(spark, [("02-01", value) for value in (0, -1, 1, 1e300)])
    common, missing, rare, unseen = collect_values(
        model.score(test_df, ["row_id"]), "anomaly_score"
    )
    assert common == missing == 0 < rare < unseen < math.inf


def test_anomaly_score_is_independent_of_previous_row(spark):
    # Use a single partition that is not a local relation, so the rows pass through generated code sequentially.
    df = spark.range(9, numPartitions=1).selectExpr(
        "id AS row_id", "array(64D, -1D, 0D)[int(id % 3)] AS x"
    )
    model = RarityModel.fit(df.filter("x != 64"), ["x"])
    assert (
        collect_values(model.score(df, ["row_id"]), "anomaly_score")
        == [math.log(4), 0, 0] * 3
    )


def test_packed_counts_omit_empty_score_buckets(spark):
    forest = TreeEnsemble(FOREST, (TREE,), ("x",), ())
    vectors_df = spark.range(80, numPartitions=1).selectExpr(
        "int(id % 2) AS label", "array(id % 5 - 1D) AS vector"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        packed_rows = growth._packed_counts(
            forest, vectors_df, [[0.1, 0.2, 0.3, 0.4, 0.6, 0.7]]
        ).collect()
    assert [tuple(row)[1:] for row in packed_rows] == [
        (2, [0.25], [8], [8]),
        (4, [0.5], [24], [24]),
        (6, [1], [8], [8]),
    ]
