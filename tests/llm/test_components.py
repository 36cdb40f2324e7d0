import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.llm.components import EDGE_SCHEMA, connected_components, star_edges
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import reference_connected_components


def expected_star_edges(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    return {node: root for node, root in roots.items() if node != root}


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
@settings(deadline=None, derandomize=True)
def test_star_edges_preserve_connectivity(edges):
    stars = star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(stars["node"], stars["parent"])) == expected_star_edges(edges)


@pytest.mark.parametrize("edges_per_task", [20, 1000])
def test_resolves_chain_and_hub_regardless_of_partitioning(spark, edges_per_task):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((199, spoke) for spoke in range(100, 140)),
        (7, 7),
        (300, 300),
    ]
    rng.shuffle(edges)
    result = connected_components(
        create_small_df(spark, edges + edges[:5], EDGE_SCHEMA).repartition(5),
        edges_per_task,
    ).collect()
    assert sorted(result) == sorted(expected_star_edges(edges).items())


def test_empty_input_returns_no_components(spark):
    assert connected_components(create_small_df(spark, [], EDGE_SCHEMA)).isEmpty()
