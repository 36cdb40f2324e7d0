"""Tests for pre-fault analysis and alert quality metrics, with hand-computed expected values."""

import pytest

from spindlecast import Period
from spindlecast.operators import alert_quality, failures
from spindlecast.operators.alerts import aggregate_into_tickets
from spindlecast.operators.labels import (
    cohort_sizes,
    drop_after_fault,
    label_by_first_fault,
)
from tests.rows import (
    day,
    faults,
    readings,
    collect_sorted_tuples,
    create_series_df,
    collect_values,
)


def test_pre_fault_history_covers_30_days_excluding_fault_day(spark):
    df = create_series_df(
        spark,
        [("06-30", 1000), ("07-01", 6), ("07-30", 1), ("07-30", 2), ("07-31", 500)],
    )
    faults_df = faults(
        spark,
        [("a", "07-31", 0), ("a", "07-31", 3), ("silent", "07-31", 0), ("a", None, 0)],
    )
    assert collect_sorted_tuples(
        failures.summarize_pre_fault_history(df, faults_df, ["x"])
    ) == [
        ("a", 1, day("07-31"), 3, day("07-30"), 3, 6),
        ("silent", 1, day("07-31"), 0, None, None, None),
    ]


def test_days_to_fault_profile_deduplicates_fault_records(spark):
    rows = [
        ("a", "07-31", 4),
        ("a", "07-31", 0),
        ("b", "07-10", None),
        ("a", "07-29", 1),
        ("a", "07-28", 9),
    ]
    faults_df = faults(spark, [("a", "07-31", 2), ("a", "07-31", 2), ("b", "07-10", 2)])
    profile_df = failures.profile_by_days_to_fault(
        readings(spark, [*rows, ("a", "08-01", 9)]), faults_df, ["x"], days=2
    )
    assert collect_sorted_tuples(profile_df) == [
        (1, 2, 0, 3, 2, 2, 0.5),
        (1, 2, 2, 1, 1, 1, 1),
    ]


def test_failure_counts_in_last_active_age_bucket_unless_disk_is_stale(spark):
    dates_by_serial = {
        "a": ["01-01", "01-30", "01-31", "01-31", "03-03"],
        "long_silent": ["01-01"],
        "healthy": ["05-01"],
    }
    df = readings(
        spark,
        [
            (serial, dt, 1)
            for serial in dates_by_serial
            for dt in dates_by_serial[serial]
        ],
    )
    rates_df = failures.failure_rates(
        df, faults(spark, [("a", "03-02", 0), ("long_silent", "02-01", 0)])
    )
    assert collect_sorted_tuples(rates_df) == [(1, 0, 4, 0, 0), (1, 1, 1, 1, 365)]


def test_screening_selects_by_absolute_correlation_and_rejects_constants(spark):
    rows = [(0, 1, 1, 7, 1), (0, 0, 2, 7, 2), (1, 0, 2, 7, None), (1, 0, 1, 7, None)]
    schema = (
        "label int, falling double, unrelated double, constant double, one_class double"
    )
    df = readings(spark, [("a", "01-01", *row) for row in rows], schema)
    assert collect_sorted_tuples(
        failures.screen_by_correlation(
            df, ["falling", "unrelated", "constant", "one_class"]
        )
    ) == [
        ("constant", 4, None, False),
        ("falling", 4, pytest.approx(-(3**-0.5)), True),
        ("one_class", 2, None, False),
        ("unrelated", 4, 0, False),
    ]


def test_cohort_sizes_count_each_reading_once_per_fault_record(spark):
    df = readings(
        spark,
        [("a", "06-30", 1), ("a", "07-01", 1), ("b", "07-01", 1), ("b", "07-01", 1)],
    )
    sizes_df = cohort_sizes(
        df, faults(spark, [("a", "07-31", 6)] * 2), {"july": Period.parse("2018-07")}
    )
    assert collect_sorted_tuples(sizes_df) == [
        ("july", 1, -1, "healthy", 2, 1, 0.5, True),
        ("july", 1, 6, "failing", 2, 1, 0.5, False),
        ("unused", 1, 6, "watched", 2, 1, 1, False),
    ]


def test_drop_after_fault_keeps_fault_day_and_drops_later_readings(spark):
    df = readings(
        spark, [("a", "07-31", 1), ("a", "08-01", 2), ("healthy", "08-01", 3)]
    )
    assert collect_values(
        drop_after_fault(label_by_first_fault(df, faults(spark, [("a", "07-31", 0)]))),
        "x",
    ) == [1, 3]


def test_lead_times_only_count_alerts_0_to_30_days_before_fault(spark):
    alert_days = [
        ("at_0", "07-31"),
        ("at_30", "07-01"),
        ("at_30", "07-01"),
        ("at_30", "07-05"),
        ("at_31", "06-30"),
    ]
    alerts_df = readings(
        spark, [(*alert, 1) for alert in [*alert_days, ("late", "08-01")]]
    )
    faults_df = faults(
        spark, [(serial, "07-31", 0) for serial in ("at_0", "at_30", "at_31", "late")]
    )
    assert collect_sorted_tuples(
        alert_quality.lead_times(alerts_df, faults_df),
        "serial_number",
        "n_alert_days",
        "lead_days",
    ) == [
        ("at_0", 1, 0),
        ("at_30", 2, 30),
        ("at_31", 0, None),
        ("late", 0, None),
    ]


def test_only_first_alert_per_disk_can_be_true_positive(spark):
    rows = [
        ("healthy", "06-30", 0.9),
        ("a", "06-30", 0.5),
        ("a", "07-01", 0.9),
        ("b", "07-01", 0.5),
    ]
    scored_df = readings(spark, rows, "pred double")
    faults_df = faults(spark, [("a", "07-31", 0), ("b", "07-01", 0)])
    # With two alerts per day, disk a's first alert is 31 days before its fault, outside the prediction horizon.
    one_per_day = (2, 2, 1, 0.5, 0.5, 0.5)
    two_per_day = (2, 3, 1, 1 / 3, 0.5, 0.4)
    assert collect_sorted_tuples(
        alert_quality.sweep_budgets(scored_df, faults_df, 2)
    ) == [(1, *one_per_day), (2, *two_per_day)]
    assert collect_sorted_tuples(
        alert_quality.alert_quality(scored_df, scored_df, faults_df)
    ) == [two_per_day]
    assert collect_sorted_tuples(
        alert_quality.alert_quality(scored_df.filter("false"), scored_df, faults_df)
    ) == [(2, 0, 0, None, 0, 0)]


def test_ticket_uses_max_score_from_first_alert_day(spark):
    alerts_df = readings(
        spark,
        [("a", "09-02", 0.3), ("a", "09-02", 0.4), ("a", "09-07", 0.9)],
        "pred double",
    )
    assert collect_sorted_tuples(aggregate_into_tickets(alerts_df)) == [
        ("a", 1, day("09-02"), day("09-07"), 2, 0.4, 0.9)
    ]
