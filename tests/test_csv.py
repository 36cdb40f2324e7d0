"""CSV ingestion tests using on-disk files with synthetic, sometimes deliberately malformed, data."""

import pytest
from pyspark.sql.types import StructType

from spindlecast import Period
from spindlecast.plans import imports, ingest
from spindlecast.sources.csv_lines import read_lines
from spindlecast.sources.feed import FEED_SCHEMA, DailyFeed
from tests.conftest import configured
from tests.rows import day, collect_sorted_tuples, collect_values

BASE_LAYOUT_CSV = (
    "serial_number,model,dt,smart_5raw\na,1,20180601,5\nb,2,20180602,nan\n"
)
ALTERNATE_LAYOUT_CSV = (
    "smart_9raw,dt,smart_5raw,model,serial_number\n24,20180701,7.0,1,a\n"
)
MALFORMED_CSV = "dt,model,serial_number,smart_5raw\n20180601,1,c,1e1\n20180601,1,c\n20180631,1,c,1\n20180601,1,c,many\n"


def test_resolves_columns_by_name_and_assigns_row_ids_in_arrival_order(spark, tmp_path):
    (tmp_path / "log_201806.csv").write_text(BASE_LAYOUT_CSV)
    (tmp_path / "log_201807.csv").write_text(ALTERNATE_LAYOUT_CSV)
    (tmp_path / "log_201808.csv").write_text(MALFORMED_CSV)
    template = str(tmp_path / "log_%Y%m.csv")
    period = Period.parse("2018-05..2018-07")
    imported_df = imports.import_monthly_logs(
        spark, template, period, str(tmp_path / "logs")
    )
    assert collect_values(
        imported_df, "source_file", "serial_number", "dt", "smart_5raw", "smart_9raw"
    ) == [
        ("log_201806.csv", "a", day("06-01"), 5, None),
        ("log_201806.csv", "b", day("06-02"), None, None),
        ("log_201807.csv", "a", day("07-01"), 7, 24),
    ]
    assert ingest.read_csv_batch(
        spark, f"{tmp_path}/", "log_%Y%m.csv", period
    ).missing == ["log_201805.csv"]


def test_daily_import_derives_file_day_from_filename(spark, tmp_path):
    (tmp_path / "20180602.csv").write_text(BASE_LAYOUT_CSV)
    template = str(tmp_path / "%Y%m%d.csv")
    imported_df = imports.import_daily_files(
        spark, template, Period.parse("2018-06"), str(tmp_path / "daily")
    )
    assert collect_values(imported_df, "datediff(file_day, dt)") == [1, 0]
    with pytest.raises(FileNotFoundError):
        imports.import_daily_files(
            spark, template, Period.parse("2018-07"), str(tmp_path / "daily")
        )


def test_feed_ignores_repeat_delivery_for_same_date(spark, tmp_path):
    feed = DailyFeed(spark, str(tmp_path / "feed"), StructType.fromDDL(FEED_SCHEMA))
    for file_day, text in [
        ("06-02", BASE_LAYOUT_CSV),
        ("07-01", ALTERNATE_LAYOUT_CSV),
        ("07-01", BASE_LAYOUT_CSV),
    ]:
        (tmp_path / "today.csv").write_text(text)
        imports.deliver_daily_file(feed, str(tmp_path / "today.csv"), day(file_day))
    feed_df = feed.read_days([day("06-02"), day("06-03"), day("07-01")])
    assert collect_values(feed_df, "dt", "smart_9raw") == [
        ("20180601", None),
        ("20180602", None),
        ("20180701", 24),
    ]
    assert feed.read_days([day("06-03")]).isEmpty()


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, both_plans):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 301))
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 200,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines = read_lines(spark, [str(tmp_path)]).collect()
    assert [
        line.line_id
        for line in sorted(lines, key=lambda line: (line.file_name, line.line_no))
    ] == list(range(600))
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_every_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    landing_dir.mkdir()
    for name, text in {
        "second.csv": MALFORMED_CSV,
        "first.csv": BASE_LAYOUT_CSV,
    }.items():
        (landing_dir / name).write_text(text)
        loaded_df = ingest.load_files(
            spark, [str(landing_dir)], table_path, quarantine_path, ["smart_5raw"]
        )
    assert (
        loaded_df.select("line_id")
        .union(spark.read.parquet(quarantine_path).select("line_id"))
        .distinct()
        .count()
        == 6
    )
    assert collect_sorted_tuples(loaded_df, "serial_number", "smart_5raw") == [
        ("a", 5),
        ("b", None),
        ("c", 10),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path), "line_no", "line_text", "reason"
    ) == [
        (3, "20180601,1,c", "field_count"),
        (4, "20180631,1,c,1", "bad_day"),
        (5, "20180601,1,c,many", "bad_number"),
    ]


def test_scan_reports_all_rejected_files_and_counts_malformed_lines(spark, tmp_path):
    (tmp_path / "damaged.csv").write_text(MALFORMED_CSV)
    file_names = [f"lacking_{i:02}.csv" for i in range(30)]
    for name in file_names:
        (tmp_path / name).write_text("serial_number,dt\na,20180601\n")
    report_path = str(tmp_path / "report")
    scan = ingest.scan_metrics(
        read_lines(spark, [str(tmp_path)], short_names=True),
        ["smart_5raw"],
        report_path,
    )
    assert collect_sorted_tuples(spark.read.parquet(report_path)) == [
        (name, ["model", "smart_5raw"]) for name in file_names
    ]
    assert (scan.rows.count(), scan.n_unreadable) == (1, 3)


def test_monthly_import_archives_raw_rows_with_contiguous_ids(
    spark, tmp_path, both_plans
):
    file_contents = {
        "log_201807_b.csv": ALTERNATE_LAYOUT_CSV
        + "1,,,,\n1,2018-07-02,1,1,a\n1,20180702,1,-1,a\n",
        "log_201807_a.csv": MALFORMED_CSV,
        "log_201805_a.csv": BASE_LAYOUT_CSV,
        "log_201806_a.csv.part": BASE_LAYOUT_CSV,
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    lines_df = read_lines(spark, [str(tmp_path)], short_names=True)
    period = Period.parse("2018-05..2018-07")
    for _ in range(2):
        result = imports.import_monthly_lines(
            lines_df,
            "log_%Y%m_?.csv",
            period,
            str(tmp_path / "logs"),
            str(tmp_path / "bad"),
            ["smart_5raw"],
        )
    assert collect_sorted_tuples(
        result.archive,
        "row_id",
        "source_file",
        "serial_number",
        "model",
        "dt",
        "smart_5raw",
    ) == [
        (1, "log_201805_a.csv", "a", 1, 20180601, 5),
        (2, "log_201805_a.csv", "b", 2, 20180602, None),
        (3, "log_201807_a.csv", "c", 1, 20180601, 10),
        (4, "log_201807_a.csv", "c", 1, 20180631, 1),
        (5, "log_201807_b.csv", "a", 1, 20180701, 7),
        (6, "log_201807_b.csv", None, None, None, None),
    ]
    expected_reasons = [
        (3, "field_count"),
        (4, "bad_day"),
        (5, "bad_key"),
        (5, "bad_number"),
    ]
    assert (
        collect_sorted_tuples(result.rejected, "line_no", "reason") == expected_reasons
    )
    assert result.missing == ["log_201806_?.csv"]
