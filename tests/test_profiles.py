"""Hand-computed test cases for profiling, validating and combining source data. The malformed lines are synthetic."""

import math

import pytest

from spindlecast import Period
from spindlecast.operators.drift import distribution_drift
from spindlecast.plans import ingest
from spindlecast.plans.storage import write_pruned_table
from spindlecast.sources.tables import create_small_df
from tests.rows import day, collect_sorted_tuples


def test_pruning_drops_only_unused_and_empty_metric_columns(spark, tmp_path):
    schema = (
        "manufacturer string, smart_3raw double, smart_5raw double, smart_8raw double"
    )
    stored_df = write_pruned_table(
        create_small_df(spark, [(None, 1, 0, math.nan), (None, 1, None, None)], schema),
        str(tmp_path),
    )
    assert stored_df.columns == ["manufacturer", "smart_5raw"]
    assert collect_sorted_tuples(stored_df) == [(None, 0), (None, None)]


def test_combine_sources_unions_by_name_and_normalizes_dates(spark):
    logs_df = create_small_df(
        spark, [(20180601, 1), (20180631, math.inf)], "dt int, smart_5raw double"
    )
    feed_df = create_small_df(
        spark, [(2, "2018-06-02")], "smart_9raw double, dt string"
    )
    assert collect_sorted_tuples(
        ingest.combine_sources({"logs": logs_df, "feed": feed_df})
    ) == [
        ("feed", day("06-02"), None, 2),
        ("logs", None, None, None),
        ("logs", day("06-01"), 1, None),
    ]


def test_audit_classifies_each_line_by_first_failed_check(spark):
    texts = [
        "serial_number,model,dt,smart_5raw",
        ",x,x",
        ",1,x,x",
        "a,1,x,x",
        "a,1,20180601,x",
    ] + ["a,1,20180601,"] * 2
    lines = [(line_no, "f", line_no, text) for line_no, text in enumerate(texts, 1)] + [
        (9, "headless", 2, ",x")
    ]
    df = create_small_df(
        spark, lines, "line_id long, file_name string, line_no long, line_text string"
    )
    assert collect_sorted_tuples(ingest.audit_lines(df)) == [
        ("f", "bad_day", 1, 4),
        ("f", "bad_key", 1, 3),
        ("f", "bad_number", 1, 5),
        ("f", "field_count", 1, 2),
        ("f", "ok", 2, 6),
        ("headless", "no_header", 1, 2),
    ]


def test_reconciliation_reports_missing_file_as_empty(spark, tmp_path):
    lines = ["a,1,20180630,1", "a,1,20180531,nan", "a,2,20180631,", ",1,20180601,2"]
    (tmp_path / "201806.csv").write_text(
        "\n".join(["serial_number,model,dt,smart_5raw", *lines])
    )
    batch = ingest.read_csv_batch(
        spark, f"{tmp_path}/", "%Y%m.csv", Period.parse("2018-06..2018-07")
    )
    assert collect_sorted_tuples(ingest.build_reconciliation_report(batch)) == [
        ("201806.csv", 4, 1, 1, day("05-31"), day("06-30"), 2, 2),
        ("201807.csv", 0, 0, 0, None, None, 0, 0),
    ]


def test_drift_is_max_distance_between_empirical_cdfs(spark, both_plans):
    train_df = create_small_df(
        spark, [(1, x) for x in (-0.0, 1, 1, 5, None)] + [(9, 1)], "model int, x double"
    )
    test_sets = {
        ("same", 1): (0, 1, 1, 5),
        ("higher", 1): (1, 6, 7),
        ("blank", 1): (None,),
        ("new", 2): (3,),
    }
    test_df = create_small_df(
        spark,
        [(*key, x) for key in test_sets for x in test_sets[key]],
        "test_set string, model int, x double",
    )
    assert collect_sorted_tuples(
        distribution_drift(train_df, test_df, ["x"], ["model"], ["test_set"])
    ) == [
        ("blank", 1, "x", 4, 0, 0.2, 1, None),
        ("higher", 1, "x", 4, 3, 0.2, 0, pytest.approx(2 / 3)),
        ("new", 2, "x", 0, 1, None, 0, None),
        ("same", 1, "x", 4, 4, 0.2, 0, 0),
    ]
