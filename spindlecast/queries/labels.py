"""Build labels, targets and training rows from the archive and the fault records."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.labels import COHORT, DAYS_TO_FAULT
from spindlecast.models.inputs import FOREST_INPUTS
from spindlecast.operators import labels
from spindlecast.panel import DISKS
from spindlecast.plans.training_set import build_training_set
from spindlecast.queries import sql
from spindlecast.smart import FOREST_TRAINING, FOREST_VALIDATION
from spindlecast.sources.fleet import Fleet
from spindlecast.sources.scratch import create_scratch_folder

_READING_FAULT_COLUMNS = (*DISKS.identity, "fault_time", "tag", "label")
_FEATURES = tuple(name for name in FOREST_INPUTS if name != "model")

_COHORT_SQL = (
    "CASE WHEN label = 1 THEN 'failing' WHEN tag = -1 THEN 'healthy' ELSE 'watched' END"
)
_TRAINABLE_SQL = (
    "(model = 1 AND tag BETWEEN -1 AND 5 OR model = 2 AND tag IN (-1, 0, 3, 4))"
)
_AMBIGUOUS_SQL = f"""(label = 0 AND tag != -1 AND row_number() OVER (
    PARTITION BY {sql.DISK_KEY}, label, tag = -1
    ORDER BY dt DESC, row_id DESC, tag DESC, fault_time DESC NULLS LAST) <= 30)"""


def label_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Left join readings to all of their disk's fault records, label by failure within the horizon, and add the cohort."""
    fleet = Fleet.tuned(spark, folder)
    return labels.label_by_record(fleet.logs(()), fleet.faults()).selectExpr(
        *_READING_FAULT_COLUMNS, f"{COHORT} AS cohort"
    )


LABEL_HORIZON_SQL = f"""
    SELECT {sql.ID_COLUMNS}, fault_time, tag, label, {_COHORT_SQL} AS cohort FROM {sql.join_all_faults(sql.LOGS)}"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report class balance by time split, disk model, fault type and cohort, flagging groups eligible for training."""
    fleet = Fleet.tuned(spark, folder)
    return labels.cohort_sizes(
        fleet.logs(()),
        fleet.faults(),
        {"train": FOREST_TRAINING, "validation": FOREST_VALIDATION},
    )


CLASS_BALANCE_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY split_name) AS share, {_TRAINABLE_SQL} AS trainable_type
    FROM (
        SELECT coalesce({sql.SPLIT}, 'unused') AS split_name, model, tag, cohort,
               count(*) AS n_rows, count(DISTINCT serial_number) AS n_disks
        FROM ({LABEL_HORIZON_SQL}) GROUP BY ALL)"""


def drop_ambiguous_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled reading-fault pairs, excluding the last 30 negatives of each disk that later fails."""
    fleet = Fleet.tuned(spark, folder)
    return labels.drop_last_watched(
        labels.label_by_record(fleet.logs(()), fleet.faults())
    ).select(*_READING_FAULT_COLUMNS)


DROP_AMBIGUOUS_NEGATIVES_SQL = f"""
    SELECT {sql.ID_COLUMNS}, fault_time, tag, label FROM {sql.join_all_faults(sql.LOGS)} QUALIFY NOT {_AMBIGUOUS_SQL}"""


def drop_negatives_near_fault(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled readings, excluding those 31 to 60 days before their disk's first fault."""
    fleet = Fleet.tuned(spark, folder)
    filtered_df = labels.drop_near_fault(
        labels.label_by_first_fault(fleet.logs(()), fleet.faults())
    )
    return filtered_df.selectExpr(
        *DISKS.identity, f"{DAYS_TO_FAULT} AS days_to_fault", "label"
    )


DROP_NEGATIVES_NEAR_FAULT_SQL = f"""
    SELECT {sql.ID_COLUMNS}, (fault_time - dt)::INT AS days_to_fault, label FROM {sql.join_first_fault(sql.LOGS)}
    WHERE days_to_fault IS NULL OR days_to_fault NOT BETWEEN 31 AND 60"""


def drop_post_fault_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled readings, excluding those after their disk's first fault because the disk has already failed."""
    fleet = Fleet.tuned(spark, folder)
    filtered_df = labels.drop_after_fault(
        labels.label_by_first_fault(fleet.logs(()), fleet.faults())
    )
    return filtered_df.select(*DISKS.identity, "fault_time", "label")


DROP_POST_FAULT_ROWS_SQL = f"""
    SELECT {sql.ID_COLUMNS}, fault_time, label FROM {sql.join_first_fault(sql.LOGS)}
    WHERE (dt > fault_time) IS NOT TRUE"""


def time_to_failure_target(spark: SparkSession, folder: str) -> DataFrame:
    """Add a regression target to each reading: the days until its disk's first fault, clipped to the horizon."""
    fleet = Fleet.tuned(spark, folder)
    targets_df = labels.with_time_to_failure(fleet.logs(()), fleet.faults())
    return targets_df.select(
        *DISKS.identity, "days_to_fault", "target_days", "beyond_horizon"
    )


TIME_TO_FAILURE_TARGET_SQL = f"""
    SELECT {sql.ID_COLUMNS}, (fault_time - dt)::INT AS days_to_fault,
           CASE WHEN days_to_fault < 0 THEN 0 WHEN days_to_fault <= 30 THEN days_to_fault ELSE 30 END AS target_days,
           label = 0 AS beyond_horizon
    FROM {sql.join_first_fault(sql.LOGS)}"""


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the forest's training and validation tables; return their union with a `split_name` column."""
    tables = build_training_set(
        Fleet.tuned(spark, folder), create_scratch_folder(spark, "training-set")
    )
    columns = (*DISKS.identity, "tag", "label", *_FEATURES)
    return tables.train.selectExpr("'train' AS split_name", *columns).unionByName(
        tables.validation_pairs.selectExpr("'validation' AS split_name", *columns)
    )


def _split_sql(split_name: str, date_filter: str) -> str:
    inputs_sql = sql.forest_inputs(
        sql.with_lag(f"(FROM {sql.LOGS} WHERE {date_filter})", sql.LEVEL_METRICS)
    )
    return f"""
        SELECT '{split_name}' AS split_name, {sql.ID_COLUMNS}, tag, label, {sql.for_each_metric("coalesce({x}, -1) AS {x}", _FEATURES)}
        FROM {sql.join_all_faults(inputs_sql)}"""


TRAINING_SET_SQL = f"""
    FROM ({_split_sql("train", sql.TRAINING)} QUALIFY NOT {_AMBIGUOUS_SQL}) WHERE {_TRAINABLE_SQL}
    UNION ALL {_split_sql("validation", sql.VALIDATION)}"""
