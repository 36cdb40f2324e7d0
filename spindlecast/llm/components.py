"""Distributed connected components, used to group near duplicates."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spindlecast.llm.tasks import Columns, map_partitions
from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"


def star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce each connected component to a star, linking every other node directly to its smallest node."""
    nodes, index = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = index[: len(src)], index[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]}


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given undirected edges (`node`, `parent`), return each `node` with its smallest reachable node as `component_id`.

    Each component's smallest node is omitted. Every iteration contracts blocks of edges to stars, links a node's other
    parents to its smallest parent, and applies pointer jumping to halve long chains. Neighbours are only aggregated or
    joined with salting, never collected into lists, and every iteration is materialized.
    """
    edges = materialize(edges)
    while True:
        stars = materialize(_contract_partitions(edges, edges_per_task))
        endpoints = stars.selectExpr(
            "inline(array(struct(node, parent), struct(parent AS node, NULL AS parent)))"
        )
        children = materialize(
            endpoints.groupBy("node")
            .agg(F.min("parent").alias("lowest"), count("*").alias("degree"))
            .filter("lowest IS NOT NULL")
        )
        if children.filter("degree > 1").isEmpty():
            return stars.selectExpr("node", "parent AS component_id")
        relinked_edges = lookup_join(
            stars, children.drop("degree"), ["node"], "inner", spread_by="parent"
        ).selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        grandparents = children.selectExpr("node AS parent", "lowest")
        with_grandparents = lookup_join(
            relinked_edges, grandparents, ["parent"], spread_by="node"
        )
        edges = materialize(
            with_grandparents.selectExpr(
                "node", "coalesce(lowest, parent) AS parent"
            ).distinct()
        )


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_block(block: list[pa.RecordBatch]) -> Columns:
        table = pa.Table.from_batches(block)
        return star_edges(table["node"].to_numpy(), table["parent"].to_numpy())

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_task:
                yield contract_block(block)
                block = []
        if block:
            yield contract_block(block)

    return map_partitions(
        edges.coalesce(max(1, math.ceil(edges.count() / edges_per_task))),
        contract_partition,
        EDGE_SCHEMA,
    )
