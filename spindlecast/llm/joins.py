"""Join small lookup tables to large text datasets."""

from pyspark.sql import DataFrame

from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize

# Shuffling text is expensive, so broadcast tables up to this measured size regardless of the session's threshold.
_BROADCAST_BYTES = 16 << 20


def join_to_texts(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    spread_by: str = "text",
) -> DataFrame:
    """Join `docs` to a table with one row per `join_key`, using a salted shuffle if it is too large to broadcast."""
    return lookup_join(
        docs,
        materialize(lookup_df),
        [join_key],
        how,
        spread_by,
        broadcast_bytes=_BROADCAST_BYTES,
    )
