"""Pack tokenized documents into training sequences with little padding.

Documents longer than the context window are split into chunks. `packing_plan` uses non-negative least squares to turn
the histogram of chunk sizes into packing patterns, and each chunk is assigned to a sequence by its rank within its size
bucket. If the lengths pack poorly, as with many copies of one text, some chunks are split again.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from spindlecast.llm.bpe import BytePairCodec
from spindlecast.llm.packing_plan import (
    PackingPattern,
    count_windows,
    find_underfilled_chunks,
    plan_windows,
)
from spindlecast.llm.tasks import Columns, select_ids_and_texts, map_texts
from spindlecast.llm.words import IdLists, lengths_to_offsets, concat_ranges
from spindlecast.operators.ranking import sum_before
from spindlecast.sources.scratch import materialize

WINDOW = 2048
END_ID = 1

_ID_BYTES = 4

# Lengths are rounded up to size buckets for planning, wasting 1.5 tokens per chunk on average for a 2048-token window.
_MAX_SIZE_BUCKETS = 512

# Chunks are ranked in roughly this many evenly sized groups, regardless of skew in the size distribution.
_RANKING_GROUPS = 8192

_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


class _PackingPlan(NamedTuple):
    """Materialized (`piece`, `size`) rows, their size histogram, and the packing patterns that cover them."""

    sized: DataFrame
    histogram: np.ndarray
    recipes: list[PackingPattern]


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    window: int = WINDOW,
    max_padding: float = 0.01,
    content: Column | str = "ids",
) -> DataFrame:
    """Chunk documents and assign the chunks to training sequences.

    See `chunk_documents` and `assign_chunks_to_sequences` for edge cases.

    If the padding fraction exceeds `max_padding`, the documents are re-encoded, poorly fitting chunks are split in two,
    and the plan with fewer windows is used. Set `max_padding` to 1 to disable this.
    `content` is the expression over `ids` to retain for each chunk. Pass a digest to avoid storing or shuffling the ids.
    """

    def build_plan(candidate_chunks: DataFrame) -> _PackingPlan:
        return _build_packing_plan(
            candidate_chunks.select("doc_id", "start", "length", content, "doc_tokens"),
            window,
        )

    chunks = chunk_documents(docs, codec, window)
    plan = build_plan(chunks)
    if (
        underfilled := find_underfilled_chunks(
            plan.recipes, len(plan.histogram) - 1, max_padding
        )
    ).any():
        split_plan = build_plan(
            _split_underfilled_chunks(chunks, underfilled, plan.histogram, window)
        )
        plan = min(
            plan, split_plan, key=lambda candidate: count_windows(candidate.recipes)
        )
    return _place(plan)


def chunk_documents(
    docs: DataFrame, codec: BytePairCodec, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Encode each row of `docs` (doc_id, text), append `end_id`, and split into full windows plus a remainder.

    Each chunk has doc_id, start, length, doc_tokens and `ids`, packed as little-endian uint32. Null or empty text
    yields one chunk containing only `end_id`. Rows with a null or duplicate doc_id are chunked normally. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded = broadcast_codec.value.encode(batch["text"])
        ids = np.insert(encoded.ids, encoded.offsets[1:], end_id).astype("<u4")
        doc_tokens = np.diff(encoded.offsets) + 1
        n_chunks = -(-doc_tokens // window)
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * window
        length = np.minimum(doc_tokens[doc_idx] - start, window)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": IdLists(ids, lengths_to_offsets(length)).to_packed(),
        }

    return map_texts(
        select_ids_and_texts(docs),
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(chunks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add or replace `sequence_id` and `offset`, both contiguous from 0, for chunks with doc_id, start and length.

    Other columns and duplicate chunks are preserved. The result is independent of input partitioning, and empty input
    returns an empty DataFrame. Raises ValueError if any length is null or outside [1, `window`].
    """
    return _place(_build_packing_plan(chunks, window))


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, chunk doc_ids and offsets, and `ids` padded to `window`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, window * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks
    )
    columns = {
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
        "ids": padded_ids,
    }
    return sequences.withColumns(columns).drop("pieces")


def _size_bucket_width(window: int) -> int:
    return math.ceil(window / _MAX_SIZE_BUCKETS)


def _size(window: int) -> str:
    """Return SQL that rounds `length` up to its size bucket, or gives 0 if it is null or outside [1, `window`]."""
    bucket_width = _size_bucket_width(window)
    return f"if(length BETWEEN 1 AND {window}, int(least(ceil(length / {bucket_width}), {window // bucket_width})), 0)"


def _lookup_by_size(values: np.ndarray) -> str:
    """Return SQL that indexes `values` by the `size` column."""
    return f"array({', '.join(map(str, values))})[size]"


def _build_packing_plan(chunks: DataFrame, window: int) -> _PackingPlan:
    unassigned_chunks = chunks.drop("sequence_id", "offset")
    sized_chunks = materialize(
        unassigned_chunks.selectExpr("struct(*) AS piece", f"{_size(window)} AS size")
    )
    histogram = np.zeros(window // _size_bucket_width(window) + 1, np.int64)
    for row in sized_chunks.groupBy("size").count().collect():
        histogram[row["size"]] = row["count"]
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    return _PackingPlan(sized_chunks, histogram, plan_windows(histogram))


def _split_underfilled_chunks(
    chunks: DataFrame, underfilled: np.ndarray, histogram: np.ndarray, window: int
) -> DataFrame:
    """Split chunks at the window boundaries they would cross if each size's `underfilled` chunks were concatenated.

    A hash approximates each chunk's rank in that order, which avoids shuffling the token ids.
    """
    bucket_width = _size_bucket_width(window)
    capacity = len(histogram) - 1
    pseudo_rank = (
        f"pmod(xxhash64(start, doc_id), {_lookup_by_size(histogram.clip(min=1))})"
    )
    free_space = f"({capacity} - turn * size % {capacity}) * {bucket_width}"
    splits = "array(struct(0L AS skipped, head AS taken), struct(head AS skipped, length - head AS taken))"
    ids = f"substring(ids, int({_ID_BYTES} * skipped + 1), int({_ID_BYTES} * taken))"
    return (
        chunks.selectExpr("*", f"{_size(window)} AS size")
        .selectExpr("*", f"{pseudo_rank} AS turn")
        .selectExpr(
            "*",
            f"if(turn < {_lookup_by_size(underfilled)}, least({free_space}, length), length) AS head",
        )
        .selectExpr("*", f"inline({splits})")
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"{ids} AS ids",
        )
    )


def _place(plan: _PackingPlan) -> DataFrame:
    assigned_chunks = (
        _with_rank_in_size(plan.sized, plan.histogram)
        .join(broadcast(_build_slots(plan.sized.sparkSession, plan.recipes)), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        )
    )
    offset = sum_before(
        "piece.length", ["sequence_id"], "piece.length DESC, piece.doc_id, piece.start"
    )
    return assigned_chunks.selectExpr("piece.*", "sequence_id", f"{offset} AS offset")


def _with_rank_in_size(sized_chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank chunks from 0 within each size bucket, using row numbers per salted group plus cumulative group offsets."""
    n_salts = (
        np.ceil(histogram * min(1.0, _RANKING_GROUPS / max(histogram.sum(), 1)))
        .clip(min=1)
        .astype(int)
    )
    salt = (
        f"pmod(xxhash64(piece.doc_id, piece.start), {_lookup_by_size(n_salts)}) AS salt"
    )
    salted = sized_chunks.selectExpr("*", salt)
    groups = (
        salted.groupBy("size", "salt")
        .count()
        .toArrow()
        .sort_by([("size", "ascending"), ("salt", "ascending")])
    )
    group_start = (
        lengths_to_offsets(groups["count"].to_numpy())[:-1]
        - lengths_to_offsets(histogram)[groups["size"].to_numpy()]
    )
    group_offsets = sized_chunks.sparkSession.createDataFrame(
        groups.append_column("group_start", [group_start])
    )
    rank_in_group = "row_number() OVER (PARTITION BY size, salt ORDER BY piece.doc_id, piece.start, xxhash64(piece))"
    with_offsets = salted.join(broadcast(group_offsets), ["size", "salt"])
    return with_offsets.selectExpr(
        "piece", "size", f"group_start + {rank_in_group} - 1 AS rank"
    )


def _build_slots(spark: SparkSession, patterns: Sequence[PackingPattern]) -> DataFrame:
    """Build a lookup table of rank ranges per pattern and size. Its row count is bounded by the number of sizes."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for sizes, repeats in patterns:
        for size, per_sequence in Counter(sizes).items():
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_sequence * repeats,
                    per_sequence,
                    first_sequence,
                )
            )
            next_rank[size] += per_sequence * repeats
        first_sequence += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
