import math
from itertools import product

import numpy as np
import pytest

from spindlecast.llm import embedding_dedup
from spindlecast.llm.cap_filters import ProductCode, l2_normalize
from spindlecast.llm.embedding_dedup import embedding_groups
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import (
    collect_sorted,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def random_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, vectors: np.ndarray):
    return create_small_df(spark, enumerate(vectors.tolist()), SCHEMA).repartition(3)


def test_decode_returns_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode(16, 9, rng)
    vectors = l2_normalize(rng.standard_normal((200, 16)))
    scores = (
        vectors
        @ np.array([sum(codewords) for codewords in product(*code.block_directions)]).T
    )
    expected_mask = (scores >= code.threshold) | (
        scores == scores.max(axis=1, keepdims=True)
    )
    assert set(zip(*code.decode(vectors))) == set(zip(*np.nonzero(expected_mask)))
    assert (code.nearest(vectors) == scores.argmax(axis=1)).all()
    assert 2 < expected_mask.sum(axis=1).mean() < 8


@pytest.mark.parametrize("pack_size", [4, 256])
def test_links_and_groups_match_brute_force(spark, pack_size):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((100, 64)))
    near_duplicates = np.concatenate(
        [
            random_vectors_at_cosine(rng, originals[[0] * 90], cosine)
            for cosine in (0.999, 0.98, 0.95)
        ]
    )
    exact_duplicates = originals[[1] * 30]
    chain = [originals[2:3]]
    for _ in range(6):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = np.concatenate(
        [
            originals,
            near_duplicates,
            exact_duplicates,
            3 * exact_duplicates,
            *chain,
            random_vectors_at_cosine(rng, originals, 0.8999),
        ]
    )
    vectors = rng.permutation(vectors)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    assert collect_sorted(
        embedding_groups(create_embeddings_df(spark, vectors), pack_size=pack_size)
    ) == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(3)
    n_duplicates = 6000
    comparison_counts = []
    vectors = random_vectors_at_cosine(
        rng,
        l2_normalize(rng.standard_normal((1, 64))).repeat(n_duplicates, axis=0),
        0.999,
    )
    map_partitions = embedding_dedup.map_partitions

    def map_partitions_spy(df, compute, schema):
        if "others" in df.columns:
            comparison_counts.append(
                df.selectExpr(
                    "sum(size(members) * size(coalesce(others, members)))"
                ).first()[0]
                or 0
            )
        return map_partitions(df, compute, schema)

    monkeypatch.setattr(embedding_dedup, "map_partitions", map_partitions_spy)
    result = embedding_groups(create_embeddings_df(spark, vectors), pack_size=32)
    assert result.select("n_links", "component_id").distinct().collect() == [
        (n_duplicates - 1, 0)
    ]
    assert sum(comparison_counts) < 0.05 * n_duplicates**2


def test_recall_is_high_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((1500, 64)))
    result = embedding_groups(
        create_embeddings_df(
            spark,
            np.concatenate(
                [originals, random_vectors_at_cosine(rng, originals, 0.9001)]
            ),
        )
    ).toPandas()
    assert result.n_links.max() == 1 and result.n_links.mean() >= 0.99


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-2.0]),
        (23, [-2.0]),
    ]
    df = create_small_df(
        spark,
        [(None, [1.0, 1.0]), *enumerate(invalid_vectors * 2), *valid_rows],
        SCHEMA,
    )
    assert collect_sorted(
        embedding_groups(
            with_conflicting_columns(df, "vector", "digest", "n_links", "node", "x")
        )
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]


def test_float_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(4)
    originals = l2_normalize(rng.standard_normal((40, 64)))
    vectors = (
        np.concatenate([originals, random_vectors_at_cosine(rng, originals, 0.9)])
        .astype(np.float32)
        .astype(np.float64)
    )
    meets_threshold = (l2_normalize(vectors[:40]) * l2_normalize(vectors[40:])).sum(
        axis=1
    ) >= 0.9
    df = create_embeddings_df(spark, vectors).selectExpr(
        "vec_id", "cast(embedding AS array<float>) AS embedding"
    )
    assert 0 < meets_threshold.sum() < 40
    assert [
        row.n_links for row in collect_sorted(embedding_groups(df))
    ] == meets_threshold.tolist() * 2


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_small_df(spark, [], SCHEMA)).isEmpty()
