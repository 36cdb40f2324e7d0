from datetime import date

import pytest

from spindlecast import Period
from spindlecast.functions.columns import named
from spindlecast.functions.dates import (
    parse_iso_date,
    parse_int_date,
    parse_date_string,
)
from spindlecast.functions.labels import is_trainable
from spindlecast.functions.usage import USAGE_FEATURES
from spindlecast.sources.tables import create_small_df
from tests.rows import readings, collect_values


def test_parse_int_date_accepts_only_valid_calendar_dates(spark):
    def get_expected_date(number):
        try:
            return (
                date(number // 10_000, number // 100 % 100, number % 100)
                if number >= 10_000_000
                else None
            )
        except ValueError:
            return None

    numbers = [
        year * 10_000 + month_day
        for year in (999, 1000, 1900, 2000, 2018, 9999, 10_000)
        for month_day in range(1400)
    ]
    df = create_small_df(
        spark,
        [(number,) for number in [*numbers, -20180101, -(2**31), 2**31 - 1]],
        "n int",
    )
    for number, parsed in df.selectExpr("n", parse_int_date("n")).collect():
        assert parsed == get_expected_date(number), number


def test_date_string_parsers_require_exact_format(spark):
    invalid = [
        "2018-6-5",
        "2018-0605",
        " 20180605",
        "2018-06-05 ",
        "2018-06-05T",
        "20180605\n",
        "20180631",
        "",
        None,
    ]
    df = readings(
        spark,
        [("a", "01-01", text) for text in ["2018-06-05", "20180605", *invalid]],
        "text string",
    )
    expected_date = date(2018, 6, 5)
    assert collect_values(df, parse_date_string("text")) == [
        expected_date,
        expected_date,
    ] + [None] * len(invalid)
    assert collect_values(df, parse_iso_date("text")) == [expected_date, None] + [
        None
    ] * len(invalid)


def test_usage_ratios_at_zero_hours_and_zero_cycles(spark):
    hours_cycles_blocks = [
        (48, 4, 100),
        (48, 0, 100),
        (48, 0, 0),
        (0, 4, 100),
        (48, None, 100),
        (48, 0, None),
    ]
    df = readings(
        spark,
        [("a", "01-01", *values, 0, 7, 2, 1) for values in hours_cycles_blocks],
        ", ".join(
            f"smart_{attribute_id}raw double"
            for attribute_id in (9, 12, 241, 242, 5, 197, 198)
        ),
    ).selectExpr("row_id", *named(USAGE_FEATURES))
    assert collect_values(df, "io_avg", "io_avg_start", "time_per_start") == [
        (50, 25, 0.5),
        (50, -1, -1),
        (0, None, -1),
        (None, 25, 0),
        (50, None, None),
        (None, None, -1),
    ]
    assert set(collect_values(df, "remap_cnt", "bad_sector_cnt")) == {(5, 3)}


def test_trainable_fault_types_depend_on_disk_model(spark):
    model_tags_df = create_small_df(
        spark, [(1, 5), (2, 3), (2, -1), (1, 6), (2, 1), (3, -1)], "model int, tag int"
    )
    assert sorted(model_tags_df.filter(is_trainable()).collect()) == [
        (1, 5),
        (2, -1),
        (2, 3),
    ]


def test_period_parsing_and_range_operations():
    period = Period.parse("2018-02..2018-04-10")
    assert (period.start, period.end, period.n_days) == (
        date(2018, 2, 1),
        date(2018, 4, 10),
        69,
    )
    assert Period.parse(str(period)) == period
    assert period.months() == [
        Period.parse(month) for month in ("2018-02", "2018-03", "2018-04")
    ]
    assert period.overlap(Period.parse("2018-04")) == Period.parse(
        "2018-04-01..2018-04-10"
    )
    assert period.overlap(Period.parse("2018-05")) is None
    assert Period.parse("2018-09").with_lead_in(21).start == date(2018, 8, 11)
    with pytest.raises(ValueError):
        Period.parse("2018-05..2018-04")
