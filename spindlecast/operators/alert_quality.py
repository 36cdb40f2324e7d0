"""Evaluate alert policies at disk level, based on whether each disk's first alert was a timely warning of its fault."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spindlecast.functions.columns import add_columns, aggregate, listed
from spindlecast.functions.labels import DAYS_TO_FAULT, is_timely
from spindlecast.operators.alerts import daily_top_k
from spindlecast.operators.disks import distinct_disks
from spindlecast.operators.labels import get_valid_faults, get_first_faults
from spindlecast.operators.skew import lookup_join
from spindlecast.panel import DISKS
from spindlecast.smart import HORIZON_DAYS

QUALITY_COLUMNS = ("n_due", "n_alerted", "n_hit", "alert_precision", "recall", "f1")


def count_due(candidates: DataFrame, faults: DataFrame) -> int:
    """Count the disks a perfect policy would alert: those with a candidate reading in the horizon before their fault."""
    timely = lookup_join(
        candidates.select(*DISKS.identity),
        get_first_faults(faults),
        DISKS.keys,
        "inner",
    ).filter(is_timely())
    return distinct_disks(timely).count()


def _sweep_policy(
    alerts: DataFrame, faults: DataFrame, n_steps: int, n_due: int
) -> DataFrame:
    """Compute a policy's quality metrics at each `step`, from 0 (strictest) to `n_steps - 1` (most permissive).

    An alert fires at every step >= `from_step`. It is the disk's first alert until an earlier day also fires, so each
    row covers a range of steps and the whole sweep takes a single pass.
    """
    disk_days = aggregate(
        alerts.filter(f"from_step < {n_steps}"),
        DISKS.entity_day,
        {"from_step": "min(from_step)"},
    )
    prior_window = f"PARTITION BY {listed(DISKS.keys)} ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    first_alerts = (
        disk_days.selectExpr(
            "*",
            f"coalesce(min(from_step) OVER ({prior_window}), {n_steps}) - 1 AS to_step",
        )
        .filter("from_step <= to_step")
        .join(get_first_faults(faults), list(DISKS.keys), "left")
    )
    ranges = aggregate(
        first_alerts,
        ["from_step", "to_step"],
        {"n_alerted": "count(*)", "n_hit": f"count_if({is_timely()})"},
    )
    all_steps = alerts.sparkSession.range(n_steps, numPartitions=1)
    step_counts = ranges.selectExpr(
        "explode(sequence(from_step, to_step)) AS step", "n_alerted", "n_hit"
    ).unionByName(
        all_steps.selectExpr("int(id) AS step", "0L AS n_alerted", "0L AS n_hit")
    )
    return aggregate(
        step_counts, ["step"], {"n_alerted": "sum(n_alerted)", "n_hit": "sum(n_hit)"}
    ).selectExpr(
        "step",
        f"{n_due}L AS n_due",
        "n_alerted",
        "n_hit",
        "try_divide(n_hit, n_alerted) AS alert_precision",
        f"try_divide(n_hit, {n_due}L) AS recall",
        f"try_divide(2 * n_hit, n_alerted + {n_due}L) AS f1",
    )


def alert_quality(
    alerts: DataFrame, candidates: DataFrame, faults: DataFrame
) -> DataFrame:
    """Return one row of `QUALITY_COLUMNS` for `alerts` selected from the readings in `candidates`."""
    return _sweep_policy(
        alerts.withColumn("from_step", lit(0)), faults, 1, count_due(candidates, faults)
    ).drop("step")


def sweep_budgets(scored: DataFrame, faults: DataFrame, max_k: int) -> DataFrame:
    """Compute `QUALITY_COLUMNS` for the daily top-k policy at each `k` from 1 to `max_k`."""
    alerts = add_columns(daily_top_k(scored, max_k), {"from_step": "alert_rank - 1"})
    return _sweep_policy(alerts, faults, max_k, count_due(scored, faults)).selectExpr(
        "step + 1 AS k", *QUALITY_COLUMNS
    )


def sweep_thresholds(
    scored: DataFrame, faults: DataFrame, lowest: int, highest: int, out_of: int
) -> DataFrame:
    """Compute `QUALITY_COLUMNS` at each threshold `grid_no / out_of`, for `grid_no` from `lowest` to `highest`."""
    # Round to the nearest grid point, then apply the same strict comparison as the threshold policy.
    nearest = f"rint(pred * {out_of})"
    highest_exceeded = f"if(pred > {nearest} / {out_of}, {nearest}, {nearest} - 1)"
    clamped = f"least(greatest({highest_exceeded}, {lowest - 1}), {highest})"
    alerts = add_columns(scored, {"from_step": f"int({highest} - {clamped})"})
    quality = _sweep_policy(
        alerts, faults, highest - lowest + 1, count_due(scored, faults)
    )
    return quality.selectExpr(
        f"{highest} - step AS grid_no",
        f"({highest} - step) / {out_of} AS threshold",
        *QUALITY_COLUMNS,
    )


def lead_times(
    alerts: DataFrame, faults: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the alert day count and the first alert's lead time within the horizon, per disk and fault day."""
    event_keys = [*DISKS.keys, "fault_time"]
    events = get_valid_faults(faults).select(*event_keys).distinct()
    joined = events.join(
        alerts.select(*DISKS.entity_day).distinct(), list(DISKS.keys), "left"
    )
    warning_day = f"if({DAYS_TO_FAULT} BETWEEN 0 AND {horizon}, dt, NULL)"
    alert_stats = aggregate(
        joined,
        event_keys,
        {
            "n_alert_days": f"int(count({warning_day}))",
            "first_alert_dt": f"min({warning_day})",
        },
    )
    return alert_stats.selectExpr(
        "*", "datediff(fault_time, first_alert_dt) AS lead_days"
    )
