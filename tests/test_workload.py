"""Tests for shuffle volume and partition sizes, using synthetic readings with incompressible metrics."""

import os
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pytest

from spindlecast import Period, settings
from spindlecast.operators import delivered
from spindlecast.operators.failures import screen_by_correlation
from spindlecast.operators.trailing import trailing
from spindlecast.plans import maintenance
from spindlecast.sources.fleet import DAILY, LOGS
from spindlecast.sources.scratch import materialize
from spindlecast.sources.tables import DatePartitionedTable
from tests.conftest import configured
from tests.rows import collect_sorted_tuples

N_ROWS = 20_000
METRICS = [f"x{i}" for i in range(16)]
METRIC_BYTES = N_ROWS * len(METRICS) * 8


def noise(spark):
    """Generate and materialize random daily readings for 500 disks over 40 days."""
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id AS row_id",
        "string(id % 500) AS serial_number",
        "1 AS model",
        "DATE '2018-06-01' + int(id DIV 500) AS dt",
        *(f"rand({100 * seed}) AS {name}" for seed, name in enumerate(METRICS)),
    )
    return materialize(df)


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    """Return the total size in bytes of the shuffle files that `job` leaves in Spark's local directory."""

    def get_file_sizes() -> dict[str, int]:
        file_sizes = {}
        for parent, _, names in os.walk(
            os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
        ):
            for name in names:
                with suppress(FileNotFoundError):
                    file_sizes[name] = Path(parent, name).stat().st_size
        return file_sizes

    existing_files = get_file_sizes()
    job()
    return sum(
        size
        for name, size in get_file_sizes().items()
        if name.startswith("shuffle_") and name not in existing_files
    )


def test_trailing_features_are_stored_without_being_shuffled(spark, tmp_path):
    df = noise(spark)
    means = trailing("mean", METRICS, [3, 7])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: maintenance.build_trailing_table(df, str(tmp_path), means)
    )
    assert shuffle_bytes < 2 * METRIC_BYTES
    assert spark.read.parquet(str(tmp_path)).count() == N_ROWS


def test_upsert_shuffles_only_keys_of_unchanged_rows(spark, tmp_path):
    df = (
        noise(spark)
        .drop("dt")
        .selectExpr("*", "DATE '2018-06-01' + int(row_id % 2) AS dt")
    )
    table = DatePartitionedTable(spark, str(tmp_path))
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": 3000}):
        table.write(df)
    updates_df = df.where("row_id % 63 = 0").withColumn("model", df["model"] + 1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            measure_shuffle_bytes(spark, lambda: table.upsert(updates_df, ["row_id"]))
            < METRIC_BYTES / 3
        )
    expected = [(row_id, 1 if row_id % 63 else 2) for row_id in range(N_ROWS)]
    assert sorted(collect_sorted_tuples(table.read(), "row_id", "model")) == expected


def test_delivered_means_partition_size_stays_bounded_as_fleet_grows(
    spark, monkeypatch
):
    max_partition_sizes = []

    def measure_and_materialize(daily_df):
        max_partition_sizes.append(
            daily_df.selectExpr("spark_partition_id() AS task")
            .toPandas()["task"]
            .value_counts()
            .max()
        )
        return materialize(daily_df)

    monkeypatch.setattr(delivered, "materialize", measure_and_materialize)
    readings_df = noise(spark).selectExpr("*", "dt AS file_day")
    means = trailing("mean", ["x0"], [3, 7])
    with configured(spark, {settings.CHUNK_ROWS_CONF: 2500}):
        for df in (readings_df.where("row_id % 5 = 0"), readings_df):
            totals_df = delivered.delivered_totals(df, ["x0"])
            delivered.with_delivered_means(
                df, totals_df, means, Period.parse("2018-06")
            )
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_latest_readings_build_and_merge_each_shuffle_once(spark, tmp_path):
    df, table_path = noise(spark), str(tmp_path)
    resent_df = df.where("row_id % 100 = 0").selectExpr("*", "dt AS file_day")
    with configured(spark, {settings.CHUNK_ROWS_CONF: 2000}):
        build_bytes = measure_shuffle_bytes(
            spark,
            lambda: maintenance.build_latest_readings({LOGS: df}, table_path, METRICS),
        )
        merge_bytes = measure_shuffle_bytes(
            spark,
            lambda: maintenance.merge_latest_readings(
                {DAILY: resent_df}, table_path, METRICS
            ),
        )
    assert max(build_bytes, merge_bytes) < 1.8 * METRIC_BYTES
    expected = [(row_id, LOGS if row_id % 100 else DAILY) for row_id in range(N_ROWS)]
    assert (
        sorted(
            collect_sorted_tuples(
                spark.read.parquet(table_path), "row_id", "source_table"
            )
        )
        == expected
    )


def test_correlation_screen_aggregate_count_is_independent_of_feature_count(
    spark, capsys
):
    labelled_df = noise(spark).selectExpr(*METRICS, "int(x0 + x1 > 1) AS label")
    var_pop_counts = []
    for features in (METRICS[:1], METRICS):
        correlations_df = screen_by_correlation(labelled_df, features)
        correlations_df.explain()
        var_pop_counts.append(capsys.readouterr().out.count("var_pop"))
    assert var_pop_counts[0] == var_pop_counts[1] > 0
    expected = labelled_df.toPandas().corr()["label"].drop("label").to_dict()
    assert dict(
        collect_sorted_tuples(correlations_df, "feature", "correlation")
    ) == pytest.approx(expected)


def test_delivered_means_join_partitions_do_not_exceed_chunk_size(spark):
    readings_df = noise(spark).selectExpr("*", "dt AS file_day")
    means = trailing("mean", ["x0"], [3, 7])
    with configured(
        spark,
        {settings.CHUNK_ROWS_CONF: 2000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        totals_df = delivered.delivered_totals(readings_df, ["x0"])
        joined_df = delivered.with_delivered_means(
            readings_df, totals_df, means, Period.parse("2018-06")
        )
        partition_ids = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()["task"]
    assert len(partition_ids) == N_ROWS and partition_ids.value_counts().max() <= 2000
