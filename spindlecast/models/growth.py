"""Evaluate a forest's ROC AUC as a function of its tree count.

Each row has one score per tree count, so there are about a hundred times as many scores as rows. To reduce shuffle
cost, scores are packed into arrays, one per tree count and score band, instead of being shuffled as individual rows.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spindlecast import settings
from spindlecast.models.ensemble import TreeEnsemble
from spindlecast.operators.roc import area_from_bands, area_from_counts
from spindlecast.sources.scratch import materialize

# Rows sampled per band to estimate band edges. At the maximum band count, the edges take 8 kB per tree.
_SAMPLES_PER_BAND = 50
_MAX_BANDS = 1000
# The band count grows with the row count, so several Arrow batches are combined to keep the packed arrays long.
_BATCHES_PER_CHUNK = 8

_PACKED_SCHEMA = "n_trees int, band int, pred array<double>, n_positive array<int>, n_negative array<int>"


def roc_auc_by_tree_count(
    forest: TreeEnsemble, labelled_df: DataFrame
) -> list[float | None]:
    """Compute the exact ROC AUC on `labelled_df` using the forest's first tree, its first two trees, and so on."""
    df = materialize(labelled_df.select("label", *dict.fromkeys(forest.inputs)))
    n_rows = df.count()
    n_bands = math.ceil(n_rows / settings.get_chunk_rows(df.sparkSession))
    vectors_df = df.selectExpr("label", f"{forest.input_vector} AS vector")
    if n_bands <= _MAX_BANDS:
        packed_df = _packed_counts(
            forest, vectors_df, _band_edges(forest, vectors_df, n_rows, n_bands)
        )
        auc_df = area_from_bands(_aggregate_bands(packed_df), ["n_trees"])
    else:
        # With this many bands the arrays would be nearly empty, so unpacked rows perform just as well.
        packed_df = _packed_counts(forest, vectors_df, np.empty((len(forest.trees), 0)))
        counts_df = packed_df.selectExpr(
            "n_trees", "inline(arrays_zip(pred, n_positive, n_negative))"
        )
        auc_df = area_from_counts(counts_df, ["n_trees"], "pred")
    auc_by_tree_count = {row.n_trees: row.auc for row in auc_df.collect()}
    return [
        auc_by_tree_count.get(n_trees) for n_trees in range(1, len(forest.trees) + 1)
    ]


def _band_edges(
    forest: TreeEnsemble, vectors_df: DataFrame, n_rows: int, n_bands: int
) -> np.ndarray:
    """Estimate score quantiles per tree count to balance band sizes. The edges affect partitioning, not results."""
    if n_bands <= 1:
        return np.empty((len(forest.trees), 0))
    sample = (
        vectors_df.sample(min(1.0, _SAMPLES_PER_BAND * n_bands / n_rows), seed=0)
        .toArrow()["vector"]
        .combine_chunks()
    )
    totals = forest.running_totals()(sample)
    return np.array(
        [
            np.quantile(total / n, np.arange(1, n_bands) / n_bands)
            for n, total in enumerate(totals, 1)
        ]
    )


def _packed_counts(
    forest: TreeEnsemble, vectors_df: DataFrame, edges: np.ndarray
) -> DataFrame:
    """Pack distinct scores and their class counts into arrays per row chunk, tree count and non-empty band."""
    running_totals = forest.running_totals()
    batches_per_chunk = _BATCHES_PER_CHUNK

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, batches_per_chunk)):
            is_positive = batch["label"].to_numpy(zero_copy_only=False) == 1
            for n_trees, total in enumerate(running_totals(batch["vector"]), 1):
                means = total / n_trees
                scores, counts = np.unique(means, return_counts=True)
                positives = np.bincount(
                    scores.searchsorted(means[is_positive]), minlength=len(scores)
                )
                offsets = np.r_[
                    0, scores.searchsorted(edges[n_trees - 1]), len(scores)
                ].astype(np.int32)
                bands = np.flatnonzero(np.diff(offsets)).astype(np.int32)
                offsets = np.unique(offsets)
                yield pa.record_batch(
                    {
                        "n_trees": np.full_like(bands, n_trees),
                        "band": bands,
                        "pred": pa.ListArray.from_arrays(offsets, scores),
                        "n_positive": pa.ListArray.from_arrays(
                            offsets, positives.astype(np.int32)
                        ),
                        "n_negative": pa.ListArray.from_arrays(
                            offsets, (counts - positives).astype(np.int32)
                        ),
                    }
                )

    return vectors_df.mapInArrow(pack_batches, _PACKED_SCHEMA)


def _aggregate_bands(packed_df: DataFrame) -> DataFrame:
    def aggregate_band(key: tuple, band: pa.Table) -> pa.Table:
        scores, positives, negatives = (
            band[name].combine_chunks().flatten().to_numpy()
            for name in ("pred", "n_positive", "n_negative")
        )
        _, rank = np.unique(scores, return_inverse=True)
        positives = np.bincount(rank, positives)
        negatives = np.bincount(rank, negatives)
        u_statistic = (positives * (negatives.cumsum() - negatives / 2)).sum()
        totals = {
            "n_positive": int(positives.sum()),
            "n_negative": int(negatives.sum()),
            "wins": float(u_statistic),
        }
        return pa.Table.from_pylist([{"n_trees": key[0], "band": key[1], **totals}])

    schema = "n_trees int, band int, n_positive bigint, n_negative bigint, wins double"
    return packed_df.groupBy("n_trees", "band").applyInArrow(aggregate_band, schema)
