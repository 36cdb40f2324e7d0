from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spindlecast import DISKS, Period
from spindlecast.functions.metrics import or_missing
from spindlecast.operators import carry
from spindlecast.operators.changes import (
    forward_fill,
    with_acceleration,
    with_changes,
    with_previous_row,
    with_previous_values,
)
from spindlecast.operators.delivered import with_previous_delivered
from tests.rows import day, readings, create_series_df, collect_values

pytestmark = pytest.mark.usefixtures("both_plans")

DAYS = [f"01-0{number}" for number in range(1, 7)]
VALUES = [None, 10, None, 0, 5, 20]


def test_computes_diffs_and_rates_for_single_disk(spark):
    lagged_df = with_previous_values(create_series_df(spark, zip(DAYS, VALUES)), ["x"])
    assert collect_values(
        with_changes(lagged_df, ["x"], rate_cap=None),
        "x",
        "x_shift",
        "x_diff",
        "x_diff_rate",
    ) == [
        (None, None, None, None),
        (10, None, None, None),
        (10, 10, 0, 0),
        (0, 10, -10, 1),
        (5, 0, 5, None),
        (20, 5, 15, 3),
    ]
    assert collect_values(
        with_changes(lagged_df, ["x"]), or_missing("x_diff_rate")
    ) == [-1, -1, 0, 1, -1, 1]


def test_previous_row_does_not_skip_nulls(spark):
    assert collect_values(
        with_previous_row(create_series_df(spark, zip(DAYS, VALUES)), ["x"]), "x_shift"
    ) == [None, *VALUES[:-1]]


def test_lag_orders_by_date_then_arrival_order(spark):
    df = create_series_df(
        spark, [("01-03", 3), ("01-01", 1), ("01-03", 4), ("01-02", 2)]
    )
    assert collect_values(with_previous_values(df, ["x"]), "x_shift") == [2, None, 3, 1]


def test_forward_fill_is_idempotent(spark):
    filled_df = forward_fill(create_series_df(spark, zip(DAYS, VALUES)), ["x"])
    assert (
        collect_values(filled_df, "x")
        == collect_values(forward_fill(filled_df, ["x"]), "x")
        == [None, 10, 10, 0, 5, 20]
    )


def test_forward_filled_values_expire_after_lookback(spark):
    df = create_series_df(
        spark, [("08-11", 7), ("08-25", None), ("09-01", None), ("09-02", None)]
    )
    assert collect_values(
        with_previous_values(df, ["x"], lookback_days=21), "x_shift"
    ) == [None, 7, 7, None]


def test_lag_resets_at_split_boundary(spark):
    df = create_series_df(spark, zip(DAYS, range(6))).selectExpr(
        "*", "day(dt) > 3 AS later"
    )
    lagged_df = with_previous_values(df, ["x"], panel=DISKS.within("later"))
    assert collect_values(lagged_df, "x_shift") == [None, 0, 1, None, 3, 4]


def test_acceleration_preserves_sign(spark):
    changes_df = with_changes(
        with_previous_values(
            create_series_df(spark, zip(DAYS, [1, 3, 9, 6, 6, 7])), ["x"]
        ),
        ["x"],
    )
    assert collect_values(with_acceleration(changes_df, ["x"]), "x_diff_ratio") == [
        None,
        None,
        3,
        -0.5,
        0,
        None,
    ]


def test_acceleration_treats_null_reading_as_zero_change(spark):
    values = [None, 2, None, 6, None, None, 7, 10]
    result_df = with_acceleration(
        create_series_df(spark, [("01-01", x) for x in values]), ["x"]
    )
    assert collect_values(result_df, "x_diff") == [None, None, 0, 4, 0, 0, 1, 3]
    assert collect_values(result_df, "x_diff_shift") == [
        None,
        None,
        None,
        0,
        4,
        0,
        0,
        1,
    ]
    assert collect_values(result_df, "x_diff_ratio") == [
        None,
        None,
        None,
        None,
        0,
        None,
        None,
        3,
    ]


def test_sparse_and_negative_row_ids_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(carry, "_FEWEST_SUMMARIES", 40)
    df = create_series_df(
        spark, [(DAYS[i // 20], None if i % 7 < 4 else i**2) for i in range(50)]
    )
    sparse_ids_df = df.withColumn("row_id", (df["row_id"] - 25) * 20)
    for operator, column in (
        (with_previous_values, "x_shift"),
        (with_acceleration, "x_diff_shift"),
    ):
        assert collect_values(operator(sparse_ids_df, ["x"]), column) == collect_values(
            operator(df, ["x"]), column
        )


DELIVERIES = st.lists(
    st.tuples(
        st.sampled_from("ab"),
        st.integers(0, 9),
        st.just(0) | st.integers(-5, 5),
        st.booleans(),
    ),
    min_size=25,
    max_size=60,
)


@given(DELIVERIES)
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_previous_delivered_matches_brute_force_search(spark, deliveries):
    start_date, lookback_days = day("09-01"), 3
    rows = [
        (
            serial,
            start_date + timedelta(arrival - delay),
            start_date + timedelta(arrival),
            i if has_value else None,
        )
        for i, (serial, arrival, delay, has_value) in enumerate(deliveries)
    ]

    def find_previous_value(row_id, target_serial, as_of_date):
        candidates = [
            (dt, other_id, value)
            for other_id, (serial, dt, file_day, value) in enumerate(rows)
            if serial == target_serial
            and value is not None
            and 0 <= (as_of_date - file_day).days <= lookback_days
        ]
        return max(
            (
                candidate
                for candidate in candidates
                if candidate[:2] < (as_of_date, row_id)
            ),
            default=[None],
        )[-1]

    period = Period.parse("2018-09-03..2018-09-09")
    expected = [
        (row_id, find_previous_value(row_id, serial, dt))
        for row_id, (serial, dt, file_day, _) in enumerate(rows)
        if dt == file_day and period.start <= dt <= period.end
    ]
    lagged_df = with_previous_delivered(
        readings(spark, rows, "file_day date, x double"), ["x"], period, lookback_days
    )
    assert collect_values(lagged_df, "row_id", "x_shift") == expected
