"""Tests for batch job side effects, such as written tables, log messages and session configuration."""

import gzip
import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spindlecast import DISKS, Period
from spindlecast.operators.disks import first_seen
from spindlecast.operators.labels import label_by_first_fault
from spindlecast.operators.trailing import trailing, with_trailing
from spindlecast.plans import ingest, maintenance, storage
from spindlecast.plans.training_set import build_training_set
from spindlecast.smart import USED_METRICS
from spindlecast.sources.fleet import (
    DAILY,
    EXTRA_FAULTS,
    FAULTS,
    LOGS,
    TEST_LOGS,
    Fleet,
)
from spindlecast.sources.telemetry import cast_telemetry
from tests.rows import collect_sorted_tuples

METRIC_SUBSET = ["smart_5raw", "smart_194_normalized"]


@pytest.fixture
def fleet(spark, awkward_folder):
    return Fleet(spark, awkward_folder)


def test_session_tuning_is_opt_in(spark, awkward_folder):
    session = spark.newSession()
    Fleet(session, awkward_folder).logs(METRIC_SUBSET)
    assert session.conf.get("spark.sql.codegen.maxFields", None) is None
    Fleet.tuned(session, awkward_folder)
    assert session.conf.get("spark.sql.codegen.maxFields") == "20"


def test_rejects_overlapping_training_and_validation_periods(fleet, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        build_training_set(
            fleet, str(tmp_path), validation=Period.parse("2018-05..2018-06")
        )


def test_merge_latest_readings_is_idempotent_and_order_independent(
    spark, fleet, tmp_path
):
    period = Period.parse("2018-08-10..2018-08-14")
    daily_df = fleet.daily(METRIC_SUBSET, period)
    test_logs_df = fleet.test_logs(METRIC_SUBSET, period)
    maintenance.build_latest_readings(
        {TEST_LOGS: test_logs_df, DAILY: daily_df},
        str(tmp_path / "whole"),
        METRIC_SUBSET,
    )
    for batch in (
        {DAILY: daily_df.filter("file_day > dt")},
        {DAILY: daily_df},
        {TEST_LOGS: test_logs_df},
    ):
        merged_df = maintenance.merge_latest_readings(
            batch, str(tmp_path / "merged"), METRIC_SUBSET
        )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "whole")), *merged_df.columns
    )


def test_incremental_feature_refresh_matches_full_rebuild(spark, fleet, tmp_path):
    logs_df = fleet.logs(METRIC_SUBSET)
    stats = trailing("mean", METRIC_SUBSET) + trailing("max", METRIC_SUBSET, [7])
    is_late = "row_id % 97 = 0"
    maintenance.build_trailing_table(
        logs_df.filter(f"NOT {is_late}"), str(tmp_path), stats
    )
    columns = [*DISKS.identity, *(stat.name for stat in stats)]
    for _ in range(2):
        maintenance.refresh_trailing_table(
            logs_df.filter(is_late), str(tmp_path), stats
        )
        assert collect_sorted_tuples(
            spark.read.parquet(str(tmp_path)), *columns
        ) == collect_sorted_tuples(with_trailing(logs_df, stats), *columns)


def test_incremental_relabelling_matches_full_rebuild(spark, fleet, tmp_path):
    maintenance.build_label_table(fleet.logs(()), fleet.faults([FAULTS]), str(tmp_path))
    assert (
        maintenance.apply_new_faults(
            fleet.faults([EXTRA_FAULTS]), str(tmp_path)
        ).count()
        > 0
    )
    assert (
        maintenance.apply_new_faults(
            fleet.faults([EXTRA_FAULTS]), str(tmp_path)
        ).count()
        == 0
    )
    columns = ("row_id", "fault_time", "label")
    expected_df = label_by_first_fault(fleet.logs(()), fleet.faults())
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), *columns
    ) == collect_sorted_tuples(expected_df, *columns)


def test_invalid_fault_records_are_logged(fleet, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, "spindlecast"):
        stored_df = ingest.store_faults({FAULTS: fleet.table(FAULTS)}, str(tmp_path))
    assert (
        f"{stored_df.filter('fault_time IS NULL').count()} a valid date" in caplog.text
    )


def test_export_preserves_time_order_across_files_sorted_by_name(fleet, tmp_path):
    exported_df = storage.export_in_time_order(fleet.logs(), str(tmp_path))
    parts = [pq.read_table(file) for file in sorted(tmp_path.glob("*.parquet"))]
    assert len(parts) > 1 and set(USED_METRICS) < set(parts[0].column_names)
    assert pa.concat_tables(parts)["row_id"].to_pylist() == [
        row.row_id for row in exported_df.orderBy("sort_no").collect()
    ]


def test_downcast_writes_selected_types_and_preserves_values(spark, fleet, tmp_path):
    archive_df = fleet.table(LOGS).select(
        "row_id", "dt", "smart_2raw", "smart_5raw", "smart_241raw", "smart_5_normalized"
    )
    column_types_df = storage.write_downcast_table(archive_df, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path))
    assert [row.stored_type for row in column_types_df.collect()] == [
        "double",
        "tinyint",
        "bigint",
        "float",
    ]
    assert stored_df.dtypes[2:] == [
        (row.column_name, row.stored_type) for row in column_types_df.collect()
    ]
    assert collect_sorted_tuples(cast_telemetry(stored_df)) == collect_sorted_tuples(
        cast_telemetry(archive_df)
    )
