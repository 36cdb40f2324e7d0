from datetime import timedelta

import pytest

from spindlecast.functions.labels import COHORT
from spindlecast.operators.labels import (
    drop_last_watched,
    drop_near_fault,
    label_by_first_fault,
    label_by_record,
    with_time_to_failure,
)
from tests.rows import (
    day,
    faults,
    readings,
    collect_sorted_tuples,
    create_series_df,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("both_plans")

READINGS_AROUND_FAULT = [
    ("a", "06-30", 0),
    ("a", "07-01", 0),
    ("a", "07-31", 0),
    ("a", "08-02", 0),
    ("b", "07-01", 0),
]


def test_label_horizon_includes_day_30_and_post_fault_readings(spark):
    labelled_df = label_by_record(
        readings(spark, READINGS_AROUND_FAULT),
        faults(spark, [("a", "07-31", 2), (None, "07-02", 1)]),
    )
    assert collect_values(labelled_df, "label", "tag", COHORT) == [
        (0, 2, "watched"),
        (1, 2, "failing"),
        (1, 2, "failing"),
        (1, 2, "failing"),
        (0, -1, "healthy"),
    ]


def test_time_to_failure_target_is_clamped_to_horizon(spark):
    targets_df = with_time_to_failure(
        readings(spark, READINGS_AROUND_FAULT),
        faults(spark, [("a", "07-31", 2), ("a", "09-01", 0)]),
    )
    assert collect_values(
        targets_df, "days_to_fault", "target_days", "beyond_horizon"
    ) == [
        (31, 30, True),
        (30, 30, False),
        (0, 0, False),
        (-2, 0, False),
        (None, 30, True),
    ]


def test_first_fault_record_per_disk_matches_label_by_first_fault(spark):
    df = readings(spark, READINGS_AROUND_FAULT)
    faults_df = faults(
        spark,
        [
            ("a", None, 0),
            ("a", "10-01", 0),
            ("a", "07-31", 5),
            ("a", "07-31", 5),
            ("b", None, 1),
        ],
    )
    labelled_df = label_by_record(df, faults_df)
    assert labelled_df.count() == 4 * 4 + 1
    columns = ("row_id", "fault_time", "label")
    assert collect_sorted_tuples(
        labelled_df.filter("fault_no <= 1"), *columns
    ) == collect_sorted_tuples(label_by_first_fault(df, faults_df), *columns)


@pytest.mark.parametrize(
    ("fault_days", "n_pairs", "n_positive", "kept_by_rows", "kept_by_days"),
    [
        ([], 92, 0, 92, 92),
        (["05-31"], 92, 31, 62, 62),
        (["08-31"], 92, 0, 62, 92),
        (["05-31"] * 2, 184, 62, 154, 124),
    ],
)
def test_drops_ambiguous_negatives(
    spark, fault_days, n_pairs, n_positive, kept_by_rows, kept_by_days
):
    df = create_series_df(
        spark, [(day("03-01") + timedelta(offset), 0) for offset in range(92)]
    )
    labelled_df = label_by_record(
        df, faults(spark, [("a", dt, 0) for dt in fault_days])
    )
    assert labelled_df.selectExpr("count(*)", "sum(label)").first() == (
        n_pairs,
        n_positive,
    )
    assert drop_last_watched(labelled_df).count() == kept_by_rows
    assert drop_near_fault(labelled_df).count() == kept_by_days


def test_drop_last_watched_drops_exactly_n_rows_with_duplicate_faults(spark):
    labelled_df = label_by_record(
        create_series_df(spark, [("01-01", 0), ("01-02", 0)]),
        faults(spark, [("a", None, 1)] * 3),
    )
    assert collect_values(drop_last_watched(labelled_df, n=4), "row_id") == [0, 0]
