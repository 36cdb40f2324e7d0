"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spindlecast.sources import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    return files.join(
        get_scratch_root(spark), f"spindlecast-{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared scratch storage that is deleted on application exit."""
    folder = _generate_scratch_path(spark, purpose)
    files.make_session_folder(spark, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back, to avoid recomputing a reused result.

    The table is deleted when the enclosing `temporary_tables` block exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = _generate_scratch_path(spark, "stage")
    remove_folder = files.make_session_folder(spark, folder)
    if stack := _cleanup_stack.get():
        stack.callback(remove_folder)
    location = files.join(folder, "rows")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in this block, so they don't accumulate in a stream."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if the session has none, so iterative algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
