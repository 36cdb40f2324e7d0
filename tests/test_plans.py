"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from spindlecast import DISKS, Period, settings
from spindlecast.models.ensemble import BOOSTED, FOREST
from spindlecast.operators import carry
from spindlecast.operators.changes import forward_fill
from spindlecast.operators.delivered import delivered_totals, with_delivered_means
from spindlecast.operators.disks import first_seen
from spindlecast.operators.ranking import with_blended_score
from spindlecast.operators.skew import heavy_key_predicate, lookup_join
from spindlecast.operators.trailing import TrailingStat
from spindlecast.plans.scoring import score_archive_with_both_models
from spindlecast.queries import alerts, changes, labels, trailing
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.model_store import load_model
from spindlecast.sources.scratch import materialize
from tests.conftest import large_table_settings, configured


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 readings, half of them from one disk on one day."""
    return spark.range(60_000).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 'looping', string(id % 997)) AS serial_number",
        "1 AS model",
        "DATE '2018-06-01' AS dt",
        "if(id % 5000 = 0, double(id), NULL) AS x",
    )


@pytest.mark.parametrize(
    "query",
    [
        changes.change_features,
        changes.bounded_lookback,
        trailing.trailing_stats,
        trailing.trailing_std,
    ],
)
def test_feature_queries_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, tiny_folder, plan_of, query
):
    plan = plan_of(query(spark, tiny_folder))
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_folder, plan_of):
    fleet = Fleet(spark, tiny_folder)
    june = Period.parse("2018-06")
    for df in (fleet.logs(["smart_5raw"], june), fleet.daily(["smart_5raw"], june)):
        plan = plan_of(df)
        assert "GreaterThanOrEqual(dt,20180601)" in plan.partition("PushedFilters")[2]
        assert re.findall(r"smart_\d+\w+", plan.partition("ReadSchema")[2]) == [
            "smart_5raw"
        ]


def test_top_k_applies_partial_limit_before_shuffle_and_scores_once(
    spark, tiny_folder, plan_of
):
    plan = plan_of(alerts.segment_top_k(spark, tiny_folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("ArrowEvalPython") == 1


def test_broadcast_join_is_used_only_below_size_threshold(spark, tiny_folder, plan_of):
    assert "BroadcastHashJoin" in plan_of(labels.label_horizon(spark, tiny_folder))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100b"}):
        assert "Broadcast" not in plan_of(labels.label_horizon(spark, tiny_folder))


def test_only_keys_above_row_threshold_are_flagged_as_skewed(spark, lopsided):
    with configured(spark, large_table_settings(heavy_rows=50_000, chunk_rows=500)):
        assert heavy_key_predicate(lopsided, DISKS.keys) is None
    with configured(spark, large_table_settings(heavy_rows=5000, chunk_rows=500)):
        skewed_df = lopsided.where(heavy_key_predicate(lopsided, DISKS.keys))
    assert skewed_df.select("serial_number").distinct().collect() == [("looping",)]


def largest_task_share(df) -> float:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toPandas()[
        "task"
    ]
    assert len(partition_ids) == 60_000
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def one_task_per_partition(spark):
    with configured(
        spark,
        large_table_settings(heavy_rows=5000, chunk_rows=500)
        | {"spark.sql.adaptive.enabled": "false"},
    ):
        yield


@pytest.mark.usefixtures("one_task_per_partition")
def test_skewed_disk_day_is_distributed_across_partitions(lopsided):
    disk_counts_df = lopsided.groupBy(*DISKS.keys).count()
    previous_day_totals_df = delivered_totals(
        lopsided.selectExpr(*DISKS.keys, "dt - 1 AS dt", "dt - 1 AS file_day", "x"),
        ["x"],
    )
    means_df = with_delivered_means(
        lopsided,
        previous_day_totals_df,
        [TrailingStat("x", "mean", 7)],
        Period.parse("2018-06"),
    )
    for df in (
        forward_fill(lopsided, ["x"]),
        lookup_join(lopsided, disk_counts_df, DISKS.keys),
        means_df,
    ):
        assert largest_task_share(df) < 0.25


@pytest.mark.usefixtures("one_task_per_partition")
def test_skewed_score_is_distributed_across_partitions(lopsided):
    scored_df = lopsided.selectExpr(
        "*", "if(row_id % 2 = 0, 0.5D, row_id / 60000) AS pred"
    )
    assert largest_task_share(with_blended_score(scored_df, {"pred": 1})) < 0.25


@pytest.mark.usefixtures("one_task_per_partition")
def test_forward_fill_avoids_partition_skew_with_sparse_row_ids(lopsided, monkeypatch):
    level_dfs, original_carry = [], carry._carry

    def carry_spy(*args):
        level_dfs.append(original_carry(*args))
        return level_dfs[-1]

    monkeypatch.setattr(carry, "_carry", carry_spy)
    filled_df = forward_fill(
        lopsided.withColumn("row_id", lopsided["row_id"] * 1_000_000), ["x"]
    )
    assert (
        filled_df.where(
            "serial_number = 'looping' AND x <=> row_id DIV 5000000000 * 5000"
        ).count()
        == 30_000
    )
    for level_df in level_dfs:
        partition_ids = level_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()["task"]
        assert partition_ids.value_counts().max() < 0.25 * 60_000


def test_skew_handling_adds_one_scan_and_two_shuffles(spark, tiny_folder, plan_of):
    with configured(spark, large_table_settings(heavy_rows=200, chunk_rows=500)):
        for query in (changes.change_features, changes.change_acceleration):
            plan = plan_of(query(spark, tiny_folder))
            assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 3)


def test_trailing_windows_read_skewed_disk_from_materialized_copy(
    spark, tiny_folder, plan_of
):
    with configured(spark, {settings.SKEW_THRESHOLD_ROWS_CONF: 200}):
        for query in (trailing.trailing_stats, trailing.trailing_std):
            plan = plan_of(query(spark, tiny_folder))
            assert "Union" in plan
            assert (
                plan.count("smart_logs.parquet")
                == plan.count("Exchange hashpartitioning")
                == 1
            )


def test_both_models_share_one_scan_and_shuffle(spark, tiny_folder, plan_of):
    fleet = Fleet(spark, tiny_folder)
    models = (load_model(spark, tiny_folder, kind) for kind in (FOREST, BOOSTED))
    first_seen_df = materialize(first_seen(fleet.logs(())))
    plan = plan_of(
        score_archive_with_both_models(
            fleet, *models, first_seen_df, Period.parse("2018-06")
        )
    )
    assert (
        plan.count("smart_logs.parquet") == plan.count("Exchange hashpartitioning") == 1
    )


def test_readings_are_not_reshuffled_after_feature_computation(
    spark, tiny_folder, plan_of
):
    fleet = Fleet(spark, tiny_folder)
    models = (load_model(spark, tiny_folder, kind) for kind in (FOREST, BOOSTED))
    first_seen_df = materialize(first_seen(fleet.logs(())))
    with configured(spark, large_table_settings(heavy_rows=100, chunk_rows=500)):
        plan = plan_of(
            score_archive_with_both_models(
                fleet, *models, first_seen_df, Period.parse("2018-06..2018-07")
            )
        )
    downstream_plan, union, upstream_plan = plan.partition("Union")
    assert union and "Exchange" not in downstream_plan
    assert upstream_plan.count("MapInArrow") == 1
