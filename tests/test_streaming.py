"""Streaming jobs must produce the same result regardless of batch size, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import pytest

from spindlecast import DISKS
from spindlecast.models.ensemble import BOOSTED, FOREST, LEAF, Tree, TreeEnsemble
from spindlecast.operators.disks import first_seen
from spindlecast.sources.feed import DailyFeed
from spindlecast.sources.fleet import DAILY, Fleet
from spindlecast.sources.tables import SnapshotTable
from spindlecast.streaming import ingest, lookback, trailing
from tests.rows import day, readings, collect_sorted_tuples

METRICS = ["smart_5raw", "smart_188raw"]
FIRST_DAY = day("09-01")


def make_stump(kind: str, feature: str, threshold: float) -> TreeEnsemble:
    tree = Tree(
        [feature, "", ""],
        [threshold, 0, 0],
        [1, LEAF, LEAF],
        [2, LEAF, LEAF],
        [0.0, 0.0, 1.0],
    )
    return TreeEnsemble(kind, (tree,), (feature,), ())


CHANGE_RATE_MODEL = make_stump(FOREST, "smart_5raw_diff_rate", 0.5)
DEVIATION_MODEL = make_stump(BOOSTED, "smart_5raw_7_days_diff", 25)


def start_job(
    name: str, feed: DailyFeed, output_dir: Path, days_per_batch: int, first_seen_df
):
    table_path = str(output_dir / "table")
    work_dir = str(output_dir / "work")
    return {
        "ingest": lambda: ingest.ingest_feed(
            feed, table_path, str(output_dir / "quarantine"), work_dir, days_per_batch
        ),
        "register": lambda: ingest.maintain_disk_registry(
            feed, table_path, work_dir, days_per_batch
        ),
        "previous": lambda: lookback.stream_previous_values(
            feed, METRICS, table_path, work_dir, days_per_batch=days_per_batch
        ),
        "top": lambda: lookback.stream_top_alerts(
            feed,
            CHANGE_RATE_MODEL,
            table_path,
            work_dir,
            FIRST_DAY,
            days_per_batch=days_per_batch,
        ),
        "means": lambda: trailing.stream_trailing_means(
            feed, METRICS, table_path, work_dir, days_per_batch=days_per_batch
        ),
        "crossing": lambda: trailing.stream_threshold_alerts(
            feed,
            DEVIATION_MODEL,
            first_seen_df,
            table_path,
            work_dir,
            FIRST_DAY,
            0.6,
            days_per_batch=days_per_batch,
        ),
    }[name]()


def delete_last_commit(work_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after a batch is written but before it is committed."""
    for commits_dir in work_dir.glob("*checkpoint/commits"):
        last_commit = max(
            (file for file in commits_dir.iterdir() if file.name.isdigit()),
            key=lambda file: int(file.name),
        )
        for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            file.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def deliveries(spark, awkward_folder):
    return (
        Fleet(spark, awkward_folder)
        .table(DAILY)
        .select("row_id", "file_day", *DISKS.entity_day, *METRICS)
    )


@pytest.fixture(scope="module")
def whole_feed(spark, deliveries, tmp_path_factory):
    feed = DailyFeed(spark, str(tmp_path_factory.mktemp("feed")), deliveries.schema)
    feed.deliver(deliveries)
    return feed


@pytest.mark.parametrize(
    "name", ["ingest", "register", "previous", "top", "means", "crossing"]
)
def test_output_is_independent_of_restarts_replays_and_batch_size(
    spark, awkward_folder, deliveries, whole_feed, tmp_path, name
):
    first_seen_df = first_seen(Fleet(spark, awkward_folder).logs(()))
    single_batch_rows = collect_sorted_tuples(
        start_job(name, whole_feed, tmp_path / "at_once", 1000, first_seen_df).finish()
    )

    feed = DailyFeed(spark, str(tmp_path / "feed"), deliveries.schema)
    feed.deliver(deliveries.filter("file_day <= '2018-09-10'"))
    start_job(name, feed, tmp_path / "stopped", 33, first_seen_df).finish()
    delete_last_commit(tmp_path / "stopped" / "work")
    feed.deliver(deliveries)
    assert (
        collect_sorted_tuples(
            start_job(name, feed, tmp_path / "stopped", 12, first_seen_df).finish()
        )
        == single_batch_rows
        != []
    )


def test_every_row_is_stored_or_quarantined(spark, deliveries, whole_feed, tmp_path):
    stored_df = start_job("ingest", whole_feed, tmp_path, 1000, None).finish()
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_tuples(
        stored_df.select("row_id").union(quarantined_df.select("row_id"))
    ) == collect_sorted_tuples(deliveries, "row_id")
    assert set(collect_sorted_tuples(quarantined_df, "reason")) == {
        ("no_serial_number",),
        ("no_model",),
        ("bad_day",),
    }


def test_history_state_stays_bounded(spark, whole_feed, tmp_path):
    state_by_job = {}
    for name in ("previous", "means"):
        start_job(name, whole_feed, tmp_path / name, 55, None).finish()
        state_by_job[name] = SnapshotTable(
            spark, str(tmp_path / name / "work" / "history")
        ).read()
    last_day = day("10-03")
    assert state_by_job["previous"].selectExpr("min(file_day)").first()[
        0
    ] == last_day - timedelta(20)
    on_time_counts_df = (
        state_by_job["previous"].filter("dt = file_day").groupBy(*DISKS.keys).count()
    )
    assert on_time_counts_df.selectExpr("max(count)").first()[0] <= len(METRICS)
    assert state_by_job["means"].selectExpr("min(dt)").first()[
        0
    ] == last_day - timedelta(30)


def make_out_of_order_feed(
    spark, base_dir: Path, values_by_date: dict[str, float]
) -> DailyFeed:
    """Create a feed of one disk's on-time readings, with the files arriving in the given order."""
    on_time_rows = [("a", dt, day(dt), value) for dt, value in values_by_date.items()]
    df = readings(spark, on_time_rows, "file_day date, smart_5raw double")
    feed = DailyFeed(spark, str(base_dir / "feed"), df.schema)
    for row_id in range(len(values_by_date)):
        feed.deliver(df.filter(f"row_id = {row_id}"))
    return feed


@pytest.mark.parametrize("size", [1, 4])
def test_out_of_order_file_is_published_and_corrects_later_days(spark, tmp_path, size):
    feed = make_out_of_order_feed(
        spark, tmp_path, {"09-01": 1, "09-03": 3, "09-02": 2, "09-04": 4}
    )
    table_path = str(tmp_path / "table")
    work_dir = str(tmp_path / "work")
    published_df = lookback.stream_previous_values(
        feed, ["smart_5raw"], table_path, work_dir, days_per_batch=size
    ).finish()
    assert collect_sorted_tuples(published_df, "smart_5raw", "smart_5raw_shift") == [
        (1, None),
        (2, 1),
        (3, 2),
        (4, 3),
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_out_of_order_file_can_move_first_alert_earlier(spark, tmp_path, size):
    feed = make_out_of_order_feed(
        spark, tmp_path, {"09-01": 0, "09-03": 100, "09-02": 50}
    )
    first_seen_df = first_seen(feed.read_days([FIRST_DAY]))
    job = trailing.stream_threshold_alerts(
        feed,
        DEVIATION_MODEL,
        first_seen_df,
        str(tmp_path / "table"),
        str(tmp_path / "work"),
        FIRST_DAY,
        0.6,
        [1],
        size,
    )
    assert collect_sorted_tuples(job.finish(), "dt") == [(day("09-02"),)]
