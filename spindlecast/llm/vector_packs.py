"""Executor-side embedding operations: normalize vectors, decode them to filters, and compare packs of vectors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spindlecast.llm.cap_filters import ProductCode, l2_normalize
from spindlecast.llm.components import star_edges
from spindlecast.llm.tasks import Columns
from spindlecast.llm.words import IdLists, lengths_to_offsets, concat_ranges

# Maps a vector dimension to its product codes.
Codes = Callable[[int], Sequence[ProductCode]]

_VECTOR_BATCH_SIZE = 2048


class _Pack(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray


def locate(batches: Iterator[pa.RecordBatch], codes: Codes) -> Iterator[Columns]:
    """Add the columns `unit` (normalized `vector`), `dimension` and `cell` (nearest filter of the first code)."""
    for batch in batches:
        for indices, unit_vectors in _unit_matrices(batch["vector"]):
            dimensions = np.full(len(indices), unit_vectors.shape[1])
            yield {name: batch[name].take(indices) for name in batch.column_names} | {
                "unit": IdLists(
                    unit_vectors.ravel(), lengths_to_offsets(dimensions)
                ).to_arrow(),
                "dimension": dimensions,
                "cell": codes(unit_vectors.shape[1])[0].nearest(unit_vectors),
            }


def decode(batches: Iterator[pa.RecordBatch], codes: Codes) -> Iterator[Columns]:
    """Yield (cluster, filter, dimension) postings for each filter, in any code, matched by a vector in `members`."""
    for batch in batches:
        clusters = np.repeat(
            batch["cluster"].to_numpy(), batch["members"].value_lengths().to_numpy()
        )
        for indices, unit_vectors in _unit_matrices(
            batch["members"].flatten().field("vector")
        ):
            all_codes = codes(unit_vectors.shape[1])
            for i, code in enumerate(all_codes):
                matched, filters = code.decode(unit_vectors)
                postings = pa.table(
                    {
                        "cluster": clusters[indices[matched]],
                        "filter": filters * len(all_codes) + i,
                    }
                )
                unique = postings.group_by(
                    postings.column_names, use_threads=False
                ).aggregate([])
                dimensions = np.full(len(unique), unit_vectors.shape[1])
                yield {
                    name: unique[name].combine_chunks() for name in unique.column_names
                } | {"dimension": dimensions}


def verify(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[Columns]:
    """Compare `members` with `others` by cosine similarity, or with each other when `others` is null.

    For each vector with a match, yields its `node`, a `parent` node in the same connected component, and `n_links`,
    the number of rows it matched in that comparison.
    """
    for batch in batches:
        pairs = zip(_unpack(batch["members"]), _unpack(batch["others"]))
        if matches := [
            links
            for pair in pairs
            if (links := _find_links(*pair, min_cosine)) is not None
        ]:
            yield dict(
                zip(("node", "parent", "n_links"), np.concatenate(matches, axis=1))
            )


def _find_links(
    source: _Pack, other: _Pack | None, min_cosine: float
) -> np.ndarray | None:
    target = other or source
    is_link = source.units @ target.units.T >= min_cosine
    left, right = np.nonzero(is_link if other else np.triu(is_link, 1))
    if not len(left):
        return None
    nodes, inverse = np.unique(
        np.concatenate([source.nodes[left], target.nodes[right]]), return_inverse=True
    )
    n_links = np.bincount(
        inverse, np.concatenate([target.copies[right], source.copies[left]])
    ).astype(np.int64)
    edges = star_edges(source.nodes[left], target.nodes[right])
    parents = nodes.copy()
    parents[np.searchsorted(nodes, edges["node"])] = edges["parent"]
    return np.stack([nodes, parents, n_links])


def _unpack(packs: pa.ListArray) -> Iterator[_Pack | None]:
    members = packs.flatten()
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    dimensions = members.field("vector").value_lengths().to_numpy()
    flat_values = np.empty(dimensions.sum())
    offsets = lengths_to_offsets(dimensions)
    for indices, unit_vectors in _unit_matrices(members.field("vector")):
        flat_values[concat_ranges(offsets[indices], dimensions[indices])] = (
            unit_vectors.ravel()
        )
    for start, end in pairwise(
        lengths_to_offsets(packs.value_lengths().fill_null(0).to_numpy())
    ):
        pack_values = flat_values[offsets[start] : offsets[end]]
        yield (
            _Pack(
                nodes[start:end],
                copies[start:end],
                pack_values.reshape(end - start, -1),
            )
            if end > start
            else None
        )


def _unit_matrices(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and matrices of float64 unit vectors, grouped by dimension in batches of bounded size."""
    lengths = vectors.value_lengths().to_numpy()
    for dimension in np.unique(lengths):
        group_indices = np.flatnonzero(lengths == dimension)
        for start in range(0, len(group_indices), _VECTOR_BATCH_SIZE):
            indices = group_indices[start : start + _VECTOR_BATCH_SIZE]
            flat_values = vectors.take(indices).flatten().to_numpy().astype(np.float64)
            yield indices, l2_normalize(flat_values.reshape(-1, dimension))
