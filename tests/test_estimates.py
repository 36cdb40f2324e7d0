"""Approximate queries must stay within their stated error bounds of the exact results."""

import random

import numpy as np
import pytest

from spindlecast.operators.disks import fleet_size
from spindlecast.queries import disks, evaluation, sql, storage
from tests.compare import run_sql


def assert_is_quantile(estimate, values, probability, rank_error):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def query_exact_results(statement, data_dir, n_keys):
    rows = (tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist())
    return {row[:n_keys]: row[n_keys:] for row in rows}


def test_approx_metric_quantiles_are_within_rank_error(spark, awkward_folder):
    statement = f"""
        SELECT model, column_name, list(value) FROM {sql.METRIC_VALUES}
        WHERE isfinite(value) AND model IS NOT NULL GROUP BY ALL"""
    exact = query_exact_results(statement, awkward_folder, 2)
    estimates = storage.approx_metric_quantiles(spark, awkward_folder).collect()
    assert len(estimates) == len(storage.PERCENTILES) * len(exact)
    for row in estimates:
        (values,) = exact[row.model, row.column_name]
        assert row.n_values == len(values)
        assert_is_quantile(row.estimate, values, row.pct / 100, 0.002)


def test_approx_alert_thresholds_are_within_rank_error(spark, awkward_folder):
    statement = f"SELECT model, list(pred) FROM {sql.forest_scores(sql.LOGS, sql.VALIDATION)} GROUP BY ALL"
    exact = query_exact_results(statement, awkward_folder, 1)
    thresholds = evaluation.approx_alert_threshold(spark, awkward_folder).collect()
    assert len(thresholds) == len(evaluation.QUANTILES_PER_MILLE) * len(exact)
    for row in thresholds:
        (scores,) = exact[(row.model,)]
        assert row.n_scores == len(scores)
        assert_is_quantile(row.threshold, scores, row.per_mille / 1000, 0.0005)


def test_approx_disk_count_is_exact_for_small_fleet(spark, awkward_folder):
    statement = f"""
        SELECT now.dt, model, count(*) FILTER (past.dt = now.dt),
               count(DISTINCT serial_number) FILTER (past.dt = now.dt), count(DISTINCT serial_number)
        FROM (SELECT DISTINCT dt, model FROM {sql.LOGS}) now JOIN {sql.LOGS} past USING (model)
        WHERE past.dt BETWEEN now.dt - 21 AND now.dt GROUP BY ALL"""
    estimates = disks.approx_active_disks(spark, awkward_folder).collect()
    assert {row[:2]: row[2:] for row in estimates} == query_exact_results(
        statement, awkward_folder, 2
    )


def test_large_fleet_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    fleet_df = spark.range(200_000).selectExpr(
        "string(id % 150000) AS serial_number",
        "1 AS model",
        "date_add('2018-06-01', int(id DIV 100000)) AS dt",
    )
    columns = ("disks_today", "disks_in_lookback")
    estimates = fleet_size(fleet_df).orderBy("dt").select(*columns).collect()
    np.testing.assert_allclose(
        estimates, [(100_000, 100_000), (100_000, 150_000)], rtol=0.05
    )
    assert (
        fleet_size(fleet_df.union(fleet_df).repartition(5))
        .orderBy("dt")
        .select(*columns)
        .collect()
        == estimates
    )


def test_approx_monthly_roc_auc_is_within_tolerance(spark, awkward_folder):
    scores_sql = sql.join_first_fault(sql.forest_scores(sql.LOGS))
    labelled_sql = (
        f"(SELECT *, date_trunc('month', dt)::DATE AS month FROM {scores_sql})"
    )
    exact = query_exact_results(
        f"FROM {sql.roc_area(labelled_sql, 'month, model')}", awkward_folder, 2
    )
    estimates = evaluation.approx_roc_auc(spark, awkward_folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row[2:] == pytest.approx(exact[row[:2]], abs=0.005)
