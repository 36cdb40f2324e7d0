"""Exploratory failure analysis: pre-fault error counters, failure rates by age and feature screening."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators import failures
from spindlecast.plans.screening import screen_change_rates
from spindlecast.queries import sql
from spindlecast.smart import ERROR_COUNTERS, HORIZON_DAYS
from spindlecast.sources.fleet import Fleet


def history_before_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize error counters over the 30 days before each fault, even if the disk did not report on the fault date."""
    fleet = Fleet.tuned(spark, folder)
    return failures.summarize_pre_fault_history(
        fleet.logs(ERROR_COUNTERS), fleet.faults(), ERROR_COUNTERS
    )


HISTORY_BEFORE_FAULTS_SQL = f"""
    SELECT fault.*, count(dt) AS n_rows, max(dt) AS last_dt,
           {sql.for_each_metric("avg({x}) AS {x}_mean, max({x}) AS {x}_max", ERROR_COUNTERS)}
    FROM (SELECT DISTINCT {sql.DISK_KEY}, fault_time FROM {sql.FAULTS} WHERE fault_time IS NOT NULL) fault
    LEFT JOIN {sql.LOGS} log ON log.serial_number = fault.serial_number AND log.model = fault.model
         AND dt BETWEEN fault_time - 30 AND fault_time - 1
    GROUP BY ALL"""


def pre_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the error counters over the 60 days before a fault, per disk model and fault type."""
    fleet = Fleet.tuned(spark, folder)
    return failures.profile_by_days_to_fault(
        fleet.logs(ERROR_COUNTERS), fleet.faults(), ERROR_COUNTERS, 2 * HORIZON_DAYS
    )


PRE_FAILURE_PROFILE_SQL = f"""
    SELECT model, tag, (fault_time - dt)::INT AS days_before,
           count(*) AS n_rows, count(DISTINCT serial_number) AS n_disks,
           {sql.for_each_metric("avg({x}) AS {x}_mean, avg(({x} > 0)::INT) AS {x}_positive_share", ERROR_COUNTERS)}
    FROM (SELECT DISTINCT * FROM {sql.FAULTS}) JOIN {sql.LOGS} USING ({sql.DISK_KEY})
    WHERE days_before BETWEEN 0 AND 60 GROUP BY ALL"""


def correlation_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each metric's change rate with the failure label and flag those that meet the selection threshold."""
    fleet = Fleet.tuned(spark, folder)
    return screen_change_rates(fleet.logs(), fleet.faults())


CORRELATION_SCREEN_SQL = f"""
    WITH metric_values AS (
        FROM {sql.join_first_fault(sql.LOGS)} UNPIVOT INCLUDE NULLS (reading FOR metric IN (COLUMNS('^smart_.*')))),
    rates AS (
        SELECT metric, label, {sql.for_each_metric(sql.CHANGE_RATE, ["reading"])} AS rate
        FROM {sql.with_lag("metric_values", ["reading"], f"{sql.DISK_KEY}, metric")})
    SELECT metric || '_diff_rate' AS feature, count(rate) AS n_rows,
           CASE WHEN min(rate) < max(rate) AND count(DISTINCT label) FILTER (rate IS NOT NULL) = 2
                THEN corr(rate, label) END AS correlation,
           coalesce(abs(correlation) >= 0.05, false) AS selected
    FROM rates GROUP BY metric"""


def failure_rate_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the annualized failure rate per disk model and 30-day age band."""
    fleet = Fleet.tuned(spark, folder)
    return failures.failure_rates(fleet.logs(()), fleet.faults())


FAILURE_RATE_BY_AGE_SQL = f"""
    WITH in_service AS (
        SELECT *, min(dt) OVER disk AS first_dt, max(dt) OVER disk AS last_dt
        FROM {sql.join_first_fault(f"(SELECT DISTINCT {sql.DISK_KEY}, dt FROM {sql.LOGS})")}
        WHERE fault_time IS NULL OR dt <= fault_time WINDOW disk AS (PARTITION BY {sql.DISK_KEY}))
    SELECT model, ((dt - first_dt) // 30)::INT AS age_band, count(*) AS n_disk_days,
           count(*) FILTER (dt = last_dt AND label = 1) AS n_failures,
           365 * n_failures / n_disk_days AS annual_failure_rate
    FROM in_service GROUP BY model, age_band"""
