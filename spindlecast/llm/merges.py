"""Apply BPE merges using segment trees.

Each word has a tree with one leaf per adjacent symbol pair, keyed by (rank, position). Internal nodes store the
minimum of their children, so the root identifies the leftmost pair with the lowest rank. Each merge updates three
leaves in O(log n) time. A word is finished when its root holds no mergeable pair.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from spindlecast.llm.words import IdLists, lengths_to_offsets, concat_ranges

# Marks an empty position when used as a token id, and an unmergeable pair when used as a rank.
SENTINEL_ID = 2**31 - 1

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_MERGE = SENTINEL_ID << _POSITION_BITS

# Words of up to 2 ** this many symbols are common enough that batching them amortizes NumPy call overhead.
_MAX_SHARED_TREE_DEPTH = 7


class Merges:
    """BPE merge table that maps each token id pair to its rank, and each rank to the merged token id."""

    def __init__(self, ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]):
        self._ranks = ranks
        self._merged_ids = np.array(merged_ids, np.int64)
        self._pairs = pd.Index(
            [left << _POSITION_BITS | right for left, right in ranks], dtype=np.int64
        )
        self._pair_ranks = np.array([*ranks.values(), SENTINEL_ID], np.int64)

    def apply(self, words: IdLists) -> IdLists:
        """Return each word's token ids after applying all merges."""
        ids = words.ids.copy()
        starts = words.offsets[:-1]
        lengths = np.diff(words.offsets)
        depths = np.ceil(np.log2(lengths.clip(min=1)))
        for depth in range(1, _MAX_SHARED_TREE_DEPTH + 1):
            depth_mask = depths == depth
            positions = concat_ranges(starts[depth_mask], lengths[depth_mask])
            ids[positions] = self._merge_in_step(
                ids[positions], lengths[depth_mask], depth
            )
        for word_idx in np.flatnonzero(depths > _MAX_SHARED_TREE_DEPTH):
            positions = slice(*words.offsets[word_idx : word_idx + 2])
            ids[positions] = self._merge_alone(ids[positions].tolist())
        return remove_gaps(IdLists(ids, words.offsets))

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single word. A trailing sentinel serves as the out-of-bounds neighbor at both ends."""
        n, ids = len(symbols), [*symbols, SENTINEL_ID]
        next_pos = list(range(1, n + 2))
        prev_pos = list(range(-1, n))

        def get_merge_key(pos: int) -> int:
            return (
                self._ranks.get((ids[pos], ids[next_pos[pos]]), SENTINEL_ID)
                << _POSITION_BITS
                | pos
            )

        def update(pos: int) -> None:
            node, min_key = n + pos, get_merge_key(pos)
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        tree = [_NO_MERGE] * n + [get_merge_key(pos) for pos in range(n)]
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < _NO_MERGE:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = (
                int(self._merged_ids[tree[1] >> _POSITION_BITS]),
                SENTINEL_ID,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                update(pos)
        return ids[:n]

    def _merge_in_step(
        self, symbols: np.ndarray, lengths: np.ndarray, depth: int
    ) -> np.ndarray:
        """Apply merges to a batch of words, one merge per word per iteration.

        All trees share one flat array, and a symbol's position is its leaf index.
        """
        n_leaves, tree_size = 1 << depth, 2 << depth
        roots = np.arange(len(lengths)) * tree_size + 1
        leaves = concat_ranges(roots - 1 + n_leaves, lengths)
        ids = np.full(len(lengths) * tree_size + 1, SENTINEL_ID)
        ids[leaves] = symbols
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)

        def get_merge_keys(positions: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                ids[positions] << _POSITION_BITS | ids[next_pos[positions]]
            )
            return self._pair_ranks[pair_indices] << _POSITION_BITS | positions

        def update(nodes: np.ndarray) -> None:
            tree_starts = nodes & -tree_size
            tree[nodes] = min_keys = get_merge_keys(nodes)
            for _ in range(depth):
                nodes, min_keys = (nodes + tree_starts) >> 1, np.minimum(
                    min_keys, tree[nodes ^ 1]
                )
                tree[nodes] = min_keys

        tree = np.full(len(ids) - 1, _NO_MERGE)
        tree[leaves] = get_merge_keys(leaves)
        word_trees = tree.reshape(-1, tree_size)
        for level in (1 << height for height in reversed(range(depth))):
            children = word_trees[:, 2 * level : 4 * level]
            word_trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        while len(roots := roots[tree[roots] < _NO_MERGE]):
            left = tree[roots] & _POSITION_MASK
            right, previous = next_pos[left], prev_pos[left]
            ids[left], ids[right] = (
                self._merged_ids[tree[roots] >> _POSITION_BITS],
                SENTINEL_ID,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for positions in (right, left, previous[ids[previous] != SENTINEL_ID]):
                update(positions)
        return ids[leaves]


def remove_gaps(words: IdLists) -> IdLists:
    is_symbol = words.ids != SENTINEL_ID
    return IdLists(words.ids[is_symbol], lengths_to_offsets(is_symbol)[words.offsets])
