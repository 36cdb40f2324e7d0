import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from spindlecast import Panel
from spindlecast.operators.trailing import (
    STATISTICS,
    TrailingStat,
    deviation_name,
    trailing,
    with_anomaly_score,
    with_deviations,
    with_trailing,
)
from spindlecast.smart import MULTI_DAY_WINDOWS, ABS_DEVIATION_WINDOWS, WINDOWS
from spindlecast.sources.tables import create_small_df
from tests.conftest import configured
from tests.rows import (
    day,
    readings,
    collect_sorted_tuples,
    create_series_df,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("both_plans")


def test_windows_use_calendar_days_and_exclude_current_day(spark):
    history = {
        "05-01": 1000,
        "05-02": 100,
        "05-17": 50,
        "05-25": 30,
        "05-27": 20,
        "05-29": 10,
        "06-01": 0,
    }
    means = trailing("mean", ["x"])
    maxima = trailing("max", ["x"], MULTI_DAY_WINDOWS)
    features_df = with_trailing(
        create_series_df(spark, history.items()), means + maxima
    )
    last_row = (
        with_deviations(features_df, ["x"], unsigned=ABS_DEVIATION_WINDOWS)
        .filter("dt = '2018-06-01'")
        .first()
    )
    assert [last_row[mean.name] for mean in means] == [None, 10, 15, 20, 27.5, 42]
    assert [last_row[maximum.name] for maximum in maxima] == [10, 20, 30, 50, 100]
    assert [last_row[deviation_name("x", days)] for days in WINDOWS] == [
        None,
        -10,
        15,
        -20,
        27.5,
        42,
    ]


def test_all_statistics_match_brute_force_reference(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aab"),
            day("01-01") + timedelta(rng.randrange(50)),
            rng.choice([None, 0.1, rng.uniform(-9, 9)]),
        )
        for _ in range(120)
    ] + [("c", day("01-05"), 1.0), ("c", day("01-06"), None)]
    reference_funcs = {
        "mean": statistics.fmean,
        "max": max,
        "min": min,
        "sum": sum,
        "count": len,
        "std": statistics.stdev,
    }
    reference_funcs["excess"] = lambda values: statistics.fmean(
        x - min(values) for x in values
    )
    stats = [
        TrailingStat("x", statistic, days)
        for statistic in STATISTICS
        for days in (1, 4, 30)
    ]
    actual = collect_values(
        with_trailing(readings(spark, rows), stats), *(stat.name for stat in stats)
    )
    for (disk, row_date, _), results in zip(rows, actual, strict=True):
        for stat, result in zip(stats, results):
            values = [
                x
                for serial, dt, x in rows
                if serial == disk and 1 <= (row_date - dt).days <= stat.days and x
            ]
            has_min_samples = len(values) >= {"count": 0, "std": 2}.get(
                stat.statistic, 1
            )
            assert result == (
                pytest.approx(reference_funcs[stat.statistic](values), rel=1e-9, abs=0)
                if has_min_samples
                else None
            )


@pytest.mark.parametrize("resets", [[], [("01-01", 0), ("09-01", 0)]])
def test_stddev_and_anomaly_score_preserve_precision_for_large_counters(spark, resets):
    deltas = [
        ("03-01", 0),
        ("03-01", 1),
        ("03-02", 1),
        ("03-03", 3),
        ("03-04", 4),
        ("03-05", 0),
    ]

    def compute_stddevs_and_scores(baseline: float) -> tuple[list, list]:
        df = create_series_df(spark, [(dt, baseline + x) for dt, x in deltas] + resets)
        stddevs = collect_values(
            with_trailing(df, [TrailingStat("x", "std", 7)]), "x_std_7_days"
        )
        return (
            stddevs[: len(deltas)],
            collect_values(with_anomaly_score(df, ["x"]), "anomaly_score")[
                : len(deltas)
            ],
        )

    stddevs, scores = compute_stddevs_and_scores(0)
    assert compute_stddevs_and_scores(4e15) == (stddevs, scores)
    assert stddevs[-1] == pytest.approx(statistics.stdev([0, 1, 1, 3, 4]))
    assert scores[-1] == pytest.approx(1.8 / stddevs[-1])


def test_counter_reset_in_long_window_does_not_affect_short_window_precision(spark):
    df = create_series_df(
        spark,
        [
            ("03-01", 0),
            ("03-11", 4e15),
            ("03-12", 4e15 + 1),
            ("03-13", 4e15 + 3),
            ("03-14", 0),
        ],
    )
    actual = collect_values(
        with_trailing(df, trailing("std", ["x"], [3, 30])), "x_std_3_days", "x_std"
    )
    assert actual[-1] == (
        pytest.approx(statistics.stdev([0, 1, 3]), rel=1e-12),
        pytest.approx(2e15),
    )


def test_outlier_outside_window_does_not_affect_means(spark):
    df = create_series_df(
        spark, [("01-01", 1e300), ("03-01", 1), ("03-02", 2), ("03-03", 0)]
    )
    assert collect_values(with_trailing(df, trailing("mean", ["x"])), "x_mean") == [
        None,
        None,
        1,
        1.5,
    ]


def test_anomaly_score_requires_non_null_value_and_nonzero_trailing_variance(spark):
    df = create_series_df(
        spark, [("01-01", 1), ("01-02", 1), ("01-03", 4), ("01-04", 8), ("01-05", None)]
    )
    scores = collect_values(with_anomaly_score(df, ["x"]), "n_usable", "anomaly_score")
    assert scores == [
        (0, None),
        (0, None),
        (0, None),
        (1, pytest.approx(6 / 3**0.5)),
        (0, None),
    ]


def test_panel_supports_custom_entity_and_date_columns(spark):
    rows = [(i, "pump", day(f"01-0{i + 1}"), i) for i in range(5)]
    df = create_small_df(
        spark, rows, "row_id bigint, machine string, measured_on date, heat double"
    )
    features_df = with_trailing(
        df, [TrailingStat("heat", "sum", 2)], Panel(("machine",), day="measured_on")
    )
    assert collect_values(features_df, "heat_sum_2_days") == [None, 0, 1, 3, 5]


def test_stddev_of_integer_values_is_exact_without_collect_list(spark, capsys):
    values = [400_000_000, 400_000_001, 400_000_003, None, -7, -7, -2, 0]
    df = create_series_df(
        spark,
        [(day("03-01") + timedelta(offset), x) for offset, x in enumerate(values)],
    )
    features_df = with_trailing(df, [TrailingStat("x", "std", 3)])
    features_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    windows = (
        [x for x in values[max(0, end - 3) : end] if x is not None]
        for end in range(len(values))
    )
    for window, actual in zip(
        windows, collect_values(features_df, "x_std_3_days"), strict=True
    ):
        assert actual == (
            pytest.approx(statistics.stdev(window), rel=1e-14, abs=0)
            if len(window) > 1
            else None
        )


def test_filtered_results_are_independent_of_arrow_batch_boundaries(spark):
    rng = random.Random(3)
    keys = [
        (disk, day("01-01") + timedelta(offset))
        for disk in "abc"
        for offset in rng.sample(range(70), 40)
    ]
    rows = [
        (
            *key,
            rng.choice([None, 1e17, rng.uniform(-9, 9)]),
            rng.choice([None, -rng.random()]),
        )
        for key in keys
    ]
    df = readings(
        spark, rows + rows[::5] + [("d", "02-01", 1.0, None)], "x double, y double"
    )
    df = df.withColumn(
        "model", expr("if(serial_number = 'b' AND day(dt) % 2 = 0, 2, 1)")
    )
    stats = (
        trailing("mean", ["x"])
        + trailing("mean", ["y"], [2, 9])
        + trailing("max", ["x", "y"], [3, 30])
    )
    expected = collect_sorted_tuples(with_trailing(df, stats).filter("month(dt) = 2"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert (
            collect_sorted_tuples(with_trailing(df, stats, only="month(dt) = 2"))
            == expected
        )
        assert with_trailing(df, stats, only="month(dt) = 12").isEmpty()
