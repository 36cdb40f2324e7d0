"""Tests for disk-level operators, with hand-computed expected values."""

import pytest

from spindlecast.operators import disks
from tests.rows import (
    day,
    readings,
    collect_sorted_tuples,
    create_series_df,
    collect_values,
)


def test_earliest_and_latest_rows_are_ordered_by_date_then_arrival(spark):
    df = create_series_df(
        spark, [("01-02", 0), ("01-01", 1), ("01-01", 2), ("01-02", 3)]
    )
    assert collect_values(disks.get_earliest_rows(df), "x") == [1]
    assert collect_values(disks.get_latest_rows(df, 3), "x", "recency") == [
        (0, 2),
        (2, 3),
        (3, 1),
    ]


def test_active_disk_filter_matches_exact_keys_without_duplicating_rows(
    spark, both_plans
):
    history_df = readings(
        spark, [(serial, "01-01", 1) for serial in ("a", "a", "a", "a", "A", "a ", "b")]
    )
    active_df = readings(
        spark, [("a", "02-01", 1), ("a", "02-02", 1), ("new", "02-01", 1)]
    )
    assert collect_values(
        disks.filter_to_active_disks(history_df, active_df), "row_id"
    ) == [0, 1, 2, 3]


def test_age_is_computed_from_stored_first_seen_date(spark):
    first_seen_df = disks.first_seen(
        create_series_df(spark, [("01-20", 1), ("01-10", None)])
    )
    df = readings(
        spark,
        [
            ("a", "01-10", 1),
            ("a", "02-09", 1),
            ("a", "01-09", 1),
            ("unknown", "01-10", 1),
        ],
    )
    assert collect_values(disks.with_age(df, first_seen_df), "time_to_first") == [
        0,
        30,
        -1,
        None,
    ]


def test_reporting_gap_exceeds_lookback_at_22_days(spark):
    df = create_series_df(
        spark,
        [(dt, 1) for dt in ("01-01", "01-02", "01-02", "01-04", "01-25", "02-16")],
    )
    assert set(
        collect_sorted_tuples(
            disks.find_reporting_gaps(df),
            "last_dt",
            "next_dt",
            "missing_days",
            "exceeds_lookback",
        )
    ) == {
        (day("01-02"), day("01-04"), 1, False),
        (day("01-04"), day("01-25"), 20, False),
        (day("01-25"), day("02-16"), 21, True),
    }


def test_disk_summary_counts_distinct_days_and_ignores_nulls(spark):
    rows = [
        ("a", "01-01", 1),
        ("a", "01-01", 3),
        ("a", "06-01", 8),
        ("a", "06-02", None),
        ("b", "03-01", None),
    ]
    disk_a, disk_b = (
        disks.summarize_disks(readings(spark, rows), ["x"])
        .orderBy("serial_number")
        .collect()
    )
    assert disk_a[2:] == (
        4,
        3,
        day("01-01"),
        day("06-02"),
        3,
        4,
        1,
        8,
        12,
        pytest.approx(13**0.5),
    )
    assert disk_b[2:] == (
        1,
        1,
        day("03-01"),
        day("03-01"),
        0,
        None,
        None,
        None,
        None,
        None,
    )


def test_coverage_counts_distinct_days_and_keeps_disks_without_history(spark):
    scoring_df = readings(
        spark, [("a", "02-01", 1), ("a", "02-02", 1), ("new", "02-01", 1)]
    )
    history_df = readings(
        spark,
        [("a", "01-05", 1), ("a", "01-05", 1), ("a", "01-09", 1), ("gone", "01-05", 1)],
    )
    coverage_df = disks.history_coverage(scoring_df, history_df)
    assert collect_sorted_tuples(coverage_df) == [
        ("a", 1, 2, day("01-09")),
        ("new", 1, 0, None),
    ]


def test_day_with_history_aggregates_preceding_30_days(spark):
    rows = [
        ("a", "01-01", 1000),
        ("a", "01-02", 4),
        ("a", "01-31", 2),
        ("a", "02-01", 500),
        ("new", "02-01", 7),
    ]
    result_df = disks.day_with_history(
        readings(spark, rows), day("02-01"), ["x"], ["mean", "max"]
    )
    assert collect_values(result_df, "x", "x_mean", "x_max") == [
        (500, 3, 4),
        (7, None, None),
    ]
