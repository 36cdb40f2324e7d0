"""Run NumPy and Arrow code on the executors in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlecast.sources import files
from spindlecast.sources.scratch import create_scratch_folder

Columns = Mapping[str, object]

# Keep slices small: intermediate arrays are tens of times larger than the input text.
_SLICE_BYTES = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that tasks can import it.

    Skipped if the package was loaded from an archive, since it was then already submitted with the application.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = files.join(
        create_scratch_folder(spark, "code"), f"{package_dir.name}-tasks.zip"
    )
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
    _shipped_to.add(sc.applicationId)


def tune_for_texts(spark: SparkSession) -> None:
    """Cap Arrow batches at the text slice size, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _SLICE_BYTES)


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, ending each one after the text that brings it to `_SLICE_BYTES` or more."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = (end_offsets[start - 1] if start else 0) + _SLICE_BYTES
        stop = min(int(np.searchsorted(end_offsets, limit)) + 1, len(end_offsets))
        yield slice(start, stop)
        start = stop


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Wrap `mapInArrow` for a function that yields mappings from column name to array or list."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(rows, lambda batches: map(compute, batches), schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice] for batch in batches for row_slice in text_slices(batch[text])
    )


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Like `map_batches`, but split batches by the byte size of the `text` column, which must not contain nulls."""
    return map_partitions(
        rows, lambda batches: map(compute, slice_batches(batches, text)), schema
    )


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitize_text())
