"""Alert policies that select scored readings for a technician to review. Scores are in the `pred` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc

from spindlecast.functions.columns import aggregate
from spindlecast.operators.ranking import top_per_group
from spindlecast.panel import DISKS
from spindlecast.period import Period
from spindlecast.smart import ALERTS_PER_DAY, MANUFACTURER
from spindlecast.sources.scratch import materialize

ALERT_COLUMNS = ("manufacturer", "model", "serial_number", "dt")


def daily_top_k(
    scored: DataFrame, k: int = ALERTS_PER_DAY, per: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` highest-scoring readings for each day and `per` group, with their `alert_rank`.

    Ties are broken by lowest disk key, then earliest delivery. The same disk can be alerted repeatedly.
    """
    return top_per_group(
        scored,
        [DISKS.day, *per],
        ["pred DESC", *DISKS.keys, DISKS.position],
        k,
        "alert_rank",
    )


def first_crossings(scored: DataFrame, threshold: float) -> DataFrame:
    """Return the first day each disk scored strictly above `threshold`, with its maximum score that day."""
    crossings = scored.filter(col("pred") > threshold)
    return aggregate(
        crossings,
        DISKS.keys,
        {"dt": "min(dt)", "pred": "min_by(pred, struct(dt, -pred))"},
    )


def aggregate_into_tickets(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts per disk: first and last alert dates, alert day count, first-day score and maximum score."""
    disk_days = aggregate(alerts, DISKS.entity_day, {"pred": "max(pred)"})
    return aggregate(
        disk_days,
        DISKS.keys,
        {
            "first_dt": "min(dt)",
            "last_dt": "max(dt)",
            "n_days": "int(count(*))",
            "pred": "min_by(pred, dt)",
            "max_pred": "max(pred)",
        },
    )


def daily_top_new_disks(
    scored: DataFrame, period: Period, k: int = ALERTS_PER_DAY
) -> DataFrame:
    """Return the `k` highest-scoring disks for each day of `period`, excluding disks alerted on an earlier day.

    Days depend on earlier days, but the dependency is bounded: at most (n - 1) * k disks are alerted before day n of a
    month, so that day's alerts must be in its top n * k. Spark computes these candidates, at most 496 * k rows a month
    regardless of fleet size, and only they are processed sequentially. An anti join excludes earlier months' disks.
    """
    months = [month.overlap(period) for month in period.months()]
    disk_days = aggregate(
        scored.filter(period.holds()), DISKS.entity_day, {"pred": "max(pred)"}
    )
    if len(months) > 1:
        disk_days = materialize(disk_days)
    alerts = _pick_new_disks(disk_days, months[0], k)
    for month in months[1:]:
        alerts = materialize(alerts)
        alerts = alerts.unionByName(
            _pick_new_disks(
                disk_days.join(alerts, list(DISKS.keys), "left_anti"), month, k
            )
        )
    return alerts


def _pick_new_disks(disk_days: DataFrame, month: Period, k: int) -> DataFrame:
    keys = list(DISKS.keys)
    ranked = top_per_group(
        disk_days.filter(month.holds()),
        ["dt"],
        ["pred DESC", *keys],
        k * month.n_days,
        "alert_rank",
    )
    candidates = ranked.filter(
        f"alert_rank <= {k} * (datediff(dt, DATE '{month.start}') + 1)"
    ).select("dt", "alert_rank", *keys, "pred")

    def select_alerts(table):
        alerted_disks = set()
        daily_counts = {}
        alerts = []
        for row in table.sort_by(
            [("dt", "ascending"), ("alert_rank", "ascending")]
        ).to_pylist():
            disk = tuple(row[key] for key in keys)
            rank = daily_counts.get(row["dt"], 0) + 1
            if rank <= k and disk not in alerted_disks:
                alerted_disks.add(disk)
                daily_counts[row["dt"]] = rank
                alerts.append(row | {"alert_rank": rank})
        return type(table).from_pylist(alerts, table.schema)

    return candidates.groupBy(trunc("dt", "month").alias("_month")).applyInArrow(
        select_alerts, candidates.schema
    )


def as_alerts(
    df: DataFrame, *extra_cols: str, manufacturer: str = MANUFACTURER
) -> DataFrame:
    """Project `df` to the alert schema (manufacturer, model, serial number, day), followed by `extra_cols`."""
    return df.withColumn("manufacturer", lit(manufacturer)).select(
        *ALERT_COLUMNS, *extra_cols
    )
