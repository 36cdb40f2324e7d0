"""Fitted tree ensembles and vectorized scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exp, expr

from spindlecast.functions.columns import array_of
from spindlecast.functions.metrics import or_missing

FOREST, BOOSTED = "forest", "boosted"
LEAF = -1

# Every task gets a copy of the model, at 40 bytes per node.
MAX_NODES = 2_000_000

# Above these limits, keeping a row bitmask per tree node or distinct split condition costs more than tree traversal.
_MOST_MASKED_NODES = 2_047
_MAX_MASKED_TESTS = 20_000


class Tree(NamedTuple):
    """A decision tree stored as parallel per-node lists, root first. Rows with feature <= threshold go left."""

    split_feature: Sequence[str]
    threshold: Sequence[float]
    left_child: Sequence[int]
    right_child: Sequence[int]
    node_value: Sequence[float]

    @classmethod
    def constant(cls, value: float) -> Tree:
        return cls([""], [0.0], [LEAF], [LEAF], [float(value)])

    @property
    def features(self) -> set[str]:
        return {
            name
            for name, child in zip(self.split_feature, self.left_child)
            if child != LEAF
        }

    @property
    def tests(self) -> dict[int, tuple[str, float]]:
        """The (feature, threshold) split condition of each internal node, keyed by node index."""
        splits = enumerate(zip(self.split_feature, self.threshold))
        return {node: split for node, split in splits if self.left_child[node] != LEAF}

    @property
    def depth(self) -> int:
        """The number of splits on the longest root-to-leaf path."""
        level_nodes = {0}
        for depth in range(len(self.left_child)):
            parents = [node for node in level_nodes if self.left_child[node] != LEAF]
            if not parents:
                return depth
            level_nodes = {
                child
                for node in parents
                for child in (self.left_child[node], self.right_child[node])
            }
        raise ValueError("the tree has a path without a leaf")


@dataclass(frozen=True)
class TreeEnsemble:
    """A forest, which averages its tree outputs, or a boosted model, which sums them to log odds.

    `inputs` are the feature columns used in training, and `raw` are the metrics they are derived from.
    """

    kind: str
    trees: tuple[Tree, ...]
    inputs: tuple[str, ...]
    raw: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.kind not in (FOREST, BOOSTED):
            raise ValueError(f"unknown kind of ensemble {self.kind!r}")
        if not self.trees or not self.inputs:
            raise ValueError(
                f"the {self.kind} model needs at least one tree and one input"
            )
        if sum(len(tree.left_child) for tree in self.trees) > MAX_NODES:
            raise ValueError(
                f"a model of more than {MAX_NODES} nodes is too large to send to every task"
            )
        if missing_features := set().union(
            *(tree.features for tree in self.trees)
        ) - set(self.inputs):
            raise ValueError(
                f"the trees split on {sorted(missing_features)}, which the input list lacks"
            )

    def first(self, n_trees: int) -> TreeEnsemble:
        """Return a copy of the ensemble truncated to its first `n_trees` trees."""
        return replace(self, trees=self.trees[:n_trees])

    @property
    def input_vector(self) -> str:
        """A SQL expression that assembles the features into an array in `inputs` order, replacing nulls with -1."""
        return array_of(or_missing(name) for name in self.inputs)

    def score(
        self, df: DataFrame, keep_cols: Sequence[str], name: str = "pred"
    ) -> DataFrame:
        """Return `keep_cols` and the score of each row. `df` must contain every feature column."""
        return df.select(*keep_cols, self.score_column().alias(name))

    def score_column(self) -> Column:
        """Return the score column. Models with the same features in one select share a single transfer of each row."""
        running_totals = self.running_totals()

        @arrow_udf("double")
        def tree_total(vectors: pa.Array) -> pa.Array:
            *_, total = running_totals(vectors)
            return pa.array(total)

        # The UDF is deterministic; marking it otherwise stops a downstream score filter from evaluating it twice.
        total = tree_total.asNondeterministic()(expr(self.input_vector))
        return total / len(self.trees) if self.kind == FOREST else 1 / (1 + exp(-total))

    def running_totals(self) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Build an executor-side function that yields the running totals of a feature vector batch after each tree.

        The closure captures only arrays, so executors do not need this package installed.
        """
        splits = sorted({split for tree in self.trees for split in tree.tests.values()})
        n_features = len(self.inputs)
        max_nodes = max(2 ** (tree.depth + 1) - 1 for tree in self.trees)
        use_bitmasks = (
            max_nodes <= _MOST_MASKED_NODES and len(splits) <= _MAX_MASKED_TESTS
        )
        iter_leaf_values = (
            self._by_masks(splits) if use_bitmasks else self._by_descent()
        )

        def running_totals(vectors: pa.Array) -> Iterator[np.ndarray]:
            # A feature-major layout keeps the values read at each node contiguous in memory.
            values = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_features)
                .T.copy()
            )
            total = np.zeros(len(vectors))
            for leaf_values in iter_leaf_values(values):
                total = total + leaf_values
                yield total

        return running_totals

    def _by_masks(
        self, splits: Sequence[tuple[str, float]]
    ) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Build a function that yields each tree's leaf values using row bitmasks, evaluating shared splits once."""
        feature_index = {name: i for i, name in enumerate(self.inputs)}
        split_index = {split: i for i, split in enumerate(splits)}
        cutpoints = [
            (
                feature_index[name],
                np.array([[threshold] for _, threshold in feature_splits]),
            )
            for name, feature_splits in groupby(splits, lambda split: split[0])
        ]
        tables = []
        for tree in self.trees:
            nodes, levels, start, node_splits = [0], [], 0, tree.tests
            while parent_idx := [
                i for i in range(start, len(nodes)) if nodes[i] in node_splits
            ]:
                start, parents = len(nodes), [nodes[i] for i in parent_idx]
                levels.append(
                    (
                        np.array(parent_idx),
                        np.array([split_index[node_splits[p]] for p in parents]),
                        start,
                    )
                )
                nodes += [
                    children[node]
                    for children in (tree.left_child, tree.right_child)
                    for node in parents
                ]
            # Encode each path with one bit per level, set when the path takes the left branch.
            paths = np.zeros(len(nodes), np.intp)
            for level, (parent_idx, _, start) in enumerate(levels):
                paths[start : start + 2 * len(parent_idx)] = np.r_[
                    paths[parent_idx] | 1 << level, paths[parent_idx]
                ]
            leaves = [i for i, node in enumerate(nodes) if node not in node_splits]
            value_by_path = np.zeros(2 ** len(levels))
            value_by_path[paths[leaves]] = [tree.node_value[nodes[i]] for i in leaves]
            tables.append((len(nodes), levels, value_by_path))

        def iter_leaf_values(values: np.ndarray) -> Iterator[np.ndarray]:
            n_rows = values.shape[1]
            masks = np.full(
                (max(n_nodes for n_nodes, *_ in tables), (n_rows + 7) // 8),
                255,
                np.uint8,
            )
            split_masks = np.vstack(
                [
                    masks[:0],
                    *(np.packbits(values[col] <= cuts, 1) for col, cuts in cutpoints),
                ]
            )
            for _, levels, value_by_path in tables:
                path = np.zeros(n_rows, np.min_scalar_type(len(value_by_path) - 1))
                for level, (parent_idx, split_ids, start) in enumerate(levels):
                    parent_masks = masks.take(parent_idx, 0)
                    right_start = start + len(parent_idx)
                    left = np.bitwise_and(
                        parent_masks,
                        split_masks.take(split_ids, 0),
                        out=masks[start:right_start],
                    )
                    np.bitwise_xor(
                        parent_masks,
                        left,
                        out=masks[right_start : right_start + len(parent_idx)],
                    )
                    path += np.unpackbits(
                        np.bitwise_or.reduce(left), count=n_rows
                    ) * path.dtype.type(1 << level)
                yield value_by_path.take(path)

        return iter_leaf_values

    def _by_descent(self) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Build a function that yields each tree's leaf values using vectorized traversal.

        All rows in a batch advance one level per step. Leaves point to themselves, so finished rows stay in place.
        """
        feature_index = {name: i for i, name in enumerate(self.inputs)}
        tables = []
        for tree in self.trees:
            children = np.column_stack([tree.right_child, tree.left_child]).astype(
                np.intp
            )
            leaves = np.flatnonzero(children[:, 1] == LEAF)
            children[leaves] = leaves[:, None]
            columns = np.array(
                [feature_index.get(name, 0) for name in tree.split_feature], np.intp
            )
            tables.append(
                (
                    tree.depth,
                    columns,
                    np.array(tree.threshold),
                    children.ravel(),
                    np.array(tree.node_value),
                )
            )

        def iter_leaf_values(values: np.ndarray) -> Iterator[np.ndarray]:
            row_idx = np.arange(values.shape[1])
            for depth, columns, thresholds, children, node_values in tables:
                offsets = columns * len(row_idx)
                node = children.take(values[columns[0]] <= thresholds[0])
                for _ in range(depth - 1):
                    # Indices are always in range; clipping is just faster than bounds checking.
                    inputs = values.take(
                        offsets.take(node, mode="clip") + row_idx, mode="clip"
                    )
                    node = children.take(
                        node + node + (inputs <= thresholds.take(node, mode="clip")),
                        mode="clip",
                    )
                yield node_values.take(node)

        return iter_leaf_values
