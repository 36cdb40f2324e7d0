"""Model persistence. A model directory contains two Parquet tables: the trees and their feature manifest."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from spindlecast.models.ensemble import Tree, TreeEnsemble
from spindlecast.sources import files
from spindlecast.sources.tables import create_small_df, write_table

_TREES = "saved_trees.parquet"
_MANIFEST = "feature_manifest.parquet"
_TREES_SCHEMA = (
    "tree_id bigint, ensemble string, tree_no int, split_feature array<string>, threshold array<double>,"
    " left_child array<int>, right_child array<int>, node_value array<double>"
)
_MANIFEST_SCHEMA = (
    "entry_id bigint, ensemble string, list_name string, seq_no int, feature string"
)


class FeatureLists(NamedTuple):
    """A model's raw metrics and input features, each in saved order."""

    raw: tuple[str, ...]
    inputs: tuple[str, ...]


def load_feature_lists(spark: SparkSession, folder: str, kind: str) -> FeatureLists:
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.join(folder, _MANIFEST)
    )
    entries = sorted(
        manifest.filter(col("ensemble") == kind).collect(),
        key=lambda row: (row.seq_no, row.entry_id),
    )
    raw, inputs = (
        tuple(row.feature for row in entries if row.list_name == name)
        for name in ("raw", "input")
    )
    if not inputs:
        raise ValueError(f"{folder} lists no inputs for a {kind} model")
    return FeatureLists(raw, inputs)


def save_feature_lists(
    spark: SparkSession,
    folder: str,
    kind: str,
    raw: Sequence[str],
    inputs: Sequence[str],
) -> None:
    lists = {"raw": raw, "input": inputs}
    entries = [
        (kind, name, seq_no, feature)
        for name in lists
        for seq_no, feature in enumerate(lists[name], 1)
    ]
    manifest = create_small_df(
        spark,
        [(index, *entry) for index, entry in enumerate(entries, 1)],
        _MANIFEST_SCHEMA,
    )
    write_table(manifest.hint("rebalance"), files.join(folder, _MANIFEST))


def load_model(spark: SparkSession, folder: str, kind: str) -> TreeEnsemble:
    raw, inputs = load_feature_lists(spark, folder, kind)
    trees_df = spark.read.schema(_TREES_SCHEMA).parquet(files.join(folder, _TREES))
    rows = sorted(
        trees_df.filter(col("ensemble") == kind).collect(),
        key=lambda row: (row.tree_no, row.tree_id),
    )
    return TreeEnsemble(
        kind,
        tuple(Tree(*(row[name] for name in Tree._fields)) for row in rows),
        inputs,
        raw,
    )


def save_model(spark: SparkSession, folder: str, model: TreeEnsemble) -> None:
    """Save `model` to `folder`, overwriting all models already stored there."""
    tree_rows = [
        (tree_no, model.kind, tree_no, *tree)
        for tree_no, tree in enumerate(model.trees, 1)
    ]
    write_table(
        create_small_df(spark, tree_rows, _TREES_SCHEMA).hint("rebalance"),
        files.join(folder, _TREES),
    )
    save_feature_lists(spark, folder, model.kind, model.raw, model.inputs)
