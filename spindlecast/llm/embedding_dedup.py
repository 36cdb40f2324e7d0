"""Find near-duplicate embeddings: assign spherical-cap filters, self-join on filter, then verify cosine similarity.

Large duplicate groups are never expanded into all pairs. Exact duplicates are collapsed into one vector with a count.
Vectors with the same best filter, which is typical of near duplicates, form a cluster that takes the union of its
members' filters. Clusters that share a filter are compared in packs (batches of bounded size), using one matrix product
per pair of packs. This yields link counts and a minimal set of edges that preserves connectivity. The core of a dense
cluster is a ball around its centroid, and comparisons are skipped when the triangle inequality guarantees that all
vectors in two balls are linked.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from spindlecast.functions.columns import aggregate
from spindlecast.llm import vector_packs
from spindlecast.llm.cap_filters import product_codes
from spindlecast.llm.components import connected_components
from spindlecast.llm.tasks import map_partitions
from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize

# With this many filters per vector, unrelated vectors rarely collide in a filter.
_FILTERS_PER_VECTOR = 256

# Numerical tolerance for angles, in radians. Anything closer to the threshold is compared pairwise.
_ANGLE_MARGIN = 1e-6

_VECTOR_KEY = ["digest", "second_digest"]
_CELL, _CLUSTER, _FILTER = (
    ["dimension", name] for name in ("cell", "cluster", "filter")
)


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    pack_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each row of `embeddings` (vec_id, embedding).

    Two vectors are linked if their cosine similarity, in double precision, is at least `min_cosine`. A pair exactly at
    the threshold is found with probability `recall`, and more similar pairs with higher probability. `n_links` counts
    a row's direct links, `component_id` is the smallest vec_id in its connected component, and `kept` flags the row
    with that id.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked, nor are rows with a
    null id. Vectors of different dimensions are not linked. Repeated rows count as duplicates of each other. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall < 1:
        raise ValueError(
            "the cosine must be above 0 and at most 1, and the recall between 0 and 1"
        )
    hashed = _with_digests(embeddings)
    max_angle = math.acos(min_cosine) - _ANGLE_MARGIN
    dedup_aggs = {"node": "min(vec_id)", "copies": "count(*)"}
    vectors = materialize(
        aggregate(
            hashed.filter("digest IS NOT NULL"), [*_VECTOR_KEY, "vector"], dedup_aggs
        )
    )
    n_filters = _FILTERS_PER_VECTOR * vectors.count()
    codes = partial(
        product_codes,
        n_filters=n_filters,
        min_cosine=min_cosine,
        recall=recall,
        seed=seed,
    )

    packs, dense_clusters = _build_packs_and_dense_clusters(
        vectors, codes, pack_size, max_angle
    )
    pairs = materialize(
        _flag_guaranteed_pairs(
            _cluster_pairs(packs, codes, pack_size), dense_clusters, max_angle
        )
    )
    verified_links = _compute_pairwise_links(
        pairs.filter("NOT certain"), packs, min_cosine
    )
    links = materialize(
        verified_links.unionByName(
            _get_guaranteed_links(pairs.filter("certain"), packs)
        )
    )

    link_counts = aggregate(links, ["node"], {"n_links": "sum(n_links)"})
    components = connected_components(
        links.filter("parent <> node").select("node", "parent")
    )
    groups = (
        vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            *_VECTOR_KEY,
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, node) AS root",
        )
    )
    linked = materialize(groups.filter("n_links > 0"))
    return lookup_join(
        materialize(hashed.drop("vector")), linked, _VECTOR_KEY, spread_by="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return vec_id, vector and a 128-bit hash of the vector in two columns, which are null for invalid rows."""
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('infinity'), false))"
    )
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    digests = (
        f"if({is_valid}, xxhash64({seed}, embedding), NULL) AS {name}"
        for seed, name in enumerate(_VECTOR_KEY)
    )
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector", *digests
    )


def _build_packs_and_dense_clusters(
    vectors: DataFrame, codes: vector_packs.Codes, pack_size: int, max_angle: float
) -> tuple[DataFrame, DataFrame]:
    """Return the packs of all clusters, and a summary row for each cluster in a cell larger than `pack_size`.

    Each such dense cell is split into two clusters: the ball of vectors within `max_angle / 2` of its centroid, and
    the rest. Packs store vectors in their input precision, which usually takes half the space of the unit vectors.
    """
    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"node long, copies long, vector {vector_type}, unit array<double>, dimension int, cell long"
    with_cells = materialize(
        map_partitions(
            vectors.drop(*_VECTOR_KEY),
            partial(vector_packs.locate, codes=codes),
            schema,
        )
    )
    dense_cells = materialize(
        _count_parts(with_cells, _CELL, pack_size).filter("n_parts > 1").select(*_CELL)
    )
    coords = lookup_join(
        with_cells, dense_cells, _CELL, "left_semi", spread_by="node"
    ).select(*_CELL, posexplode("unit"))
    coord_sums = aggregate(coords, [*_CELL, "pos"], {"total": "sum(col)"})
    centroid_expr = "transform(sort_array(collect_list(struct(pos, total))).total, x -> x / sqrt(sum(total * total)))"
    centroids = materialize(aggregate(coord_sums, _CELL, {"centre": centroid_expr}))

    assigned = lookup_join(with_cells, centroids, _CELL, spread_by="node").withColumn(
        "angle", expr(_angle("unit", "centre"))
    )
    assigned = assigned.withColumn(
        "cluster",
        expr(f"2 * cell + if(2 * angle + {_ANGLE_MARGIN} < {max_angle}D, 1, 0)"),
    )
    aggs = {
        "n_parts": f"ceil(count(*) / {pack_size})",
        "ball": "struct(min(node) AS node, sum(copies) AS copies, max(angle) AS radius, any_value(centre) AS centre)",
    }
    dense_clusters = materialize(
        aggregate(assigned.filter("centre IS NOT NULL"), _CLUSTER, aggs)
    )
    members = assigned.selectExpr(*_CLUSTER, "struct(node, copies, vector) AS member")
    with_parts = lookup_join(
        members, dense_clusters.drop("ball"), _CLUSTER, spread_by="member.node"
    )
    return (
        materialize(
            _split_into_parts(with_parts.fillna(1, ["n_parts"]), _CLUSTER, "member")
        ),
        dense_clusters,
    )


def _cluster_pairs(
    packs: DataFrame, codes: vector_packs.Codes, tile_size: int
) -> DataFrame:
    """Return the distinct pairs of clusters that share a filter, plus a self-pair for each multi-vector cluster."""
    schema = "cluster long, dimension int, filter long"
    postings = materialize(
        map_partitions(packs, partial(vector_packs.decode, codes=codes), schema)
    )
    shared_filters = materialize(
        _count_parts(postings, _FILTER, tile_size).filter("n_rows > 1").drop("n_rows")
    )
    parts = materialize(
        _split_into_parts(
            lookup_join(
                postings, shared_filters, _FILTER, "inner", spread_by="cluster"
            ),
            _FILTER,
            "cluster",
        )
    )
    # Tile the self-join so that a hot filter is spread across tasks, one per tile.
    row_tiles = parts.selectExpr(
        *_FILTER,
        "part AS row",
        "explode(sequence(part, n_parts - 1)) AS column",
        "members",
    )
    col_tiles = parts.selectExpr(
        *_FILTER,
        "explode(sequence(0, part)) AS row",
        "part AS column",
        "members AS others",
    )
    candidate_pairs = (
        row_tiles.join(col_tiles, [*_FILTER, "row", "column"])
        .selectExpr("dimension", "explode(members) AS one", "others")
        .selectExpr("dimension", "one", "explode(array_remove(others, one)) AS other")
        .selectExpr(
            "dimension", "least(one, other) AS cluster", "greatest(one, other) AS other"
        )
    )
    self_pairs = packs.filter("n_parts > 1 OR size(members) > 1").selectExpr(
        *_CLUSTER, "cluster AS other"
    )
    return materialize(candidate_pairs.union(self_pairs).distinct())


def _flag_guaranteed_pairs(
    pairs: DataFrame, dense_clusters: DataFrame, max_angle: float
) -> DataFrame:
    """Add each side's pack count and ball, and set `certain` if every vector pair is guaranteed to be linked."""
    right_clusters = dense_clusters.selectExpr(
        "dimension", "cluster AS other", "n_parts AS other_parts", "ball AS other_ball"
    )
    with_left = lookup_join(pairs, dense_clusters, _CLUSTER, spread_by="other")
    with_both = lookup_join(
        with_left,
        right_clusters,
        ["dimension", "other"],
        spread_by="cluster",
        sized_like=pairs,
    )
    upper_bound = f"{_angle('ball.centre', 'other_ball.centre')} + ball.radius + other_ball.radius"
    without_centroids = {
        name: col(name).dropFields("centre") for name in ("ball", "other_ball")
    }
    flagged = with_both.withColumns(
        {
            "certain": expr(f"coalesce({upper_bound} < {max_angle}D, false)"),
            **without_centroids,
        }
    )
    return flagged.fillna(1, ["n_parts", "other_parts"])


def _get_guaranteed_links(pairs: DataFrame, packs: DataFrame) -> DataFrame:
    """Link each member of a ball to all rows in the paired balls, excluding its own exact duplicates."""
    swapped = pairs.filter("cluster <> other").selectExpr(
        "dimension", "other", "cluster", "other_ball", "ball"
    )
    symmetric_pairs = pairs.select(*_CLUSTER, "other", "ball", "other_ball").union(
        swapped
    )
    aggs = {
        "parent": "min(ball.node)",
        "n_rows": "sum(other_ball.copies)",
        "has_itself": "bool_or(cluster = other)",
    }
    totals = materialize(aggregate(symmetric_pairs, _CLUSTER, aggs))
    members = lookup_join(
        packs, totals, _CLUSTER, "inner", spread_by="part"
    ).selectExpr("*", "inline(members)")
    ball_edges = pairs.selectExpr(
        "ball.node", "other_ball.node AS parent", "0L AS n_links"
    )
    return members.selectExpr(
        "node", "parent", "n_rows - if(has_itself, copies, 0) AS n_links"
    ).union(ball_edges)


def _compute_pairwise_links(
    pairs: DataFrame, packs: DataFrame, min_cosine: float
) -> DataFrame:
    """Compute the links for each cluster pair by comparing every pack on one side with every pack on the other."""
    other_part_expr = (
        "explode(sequence(if(cluster = other, part, 0), other_parts - 1)) AS other_part"
    )
    left_key = [*_CLUSTER, "part"]
    right_key = ["dimension", "other", "other_part"]
    tiles = materialize(
        pairs.selectExpr(
            *_CLUSTER,
            "explode(sequence(0, n_parts - 1)) AS part",
            "other",
            "other_parts",
        )
        .repartition(*left_key)
        .selectExpr(*left_key, "other", other_part_expr)
    )
    required_packs = materialize(
        tiles.select(*left_key).union(tiles.select(*right_key)).distinct()
    )
    pack_members = materialize(
        packs.join(required_packs, left_key, "left_semi").select(*left_key, "members")
    )
    with_left = lookup_join(
        tiles, pack_members, left_key, "inner", spread_by="other, other_part"
    )
    with_both = lookup_join(
        with_left,
        pack_members.toDF(*right_key, "others"),
        right_key,
        "inner",
        spread_by="cluster, part",
        sized_like=tiles,
    )
    pack_pairs = with_both.selectExpr(
        "members", "if(cluster = other AND part = other_part, NULL, others) AS others"
    )
    verify = partial(vector_packs.verify, min_cosine=min_cosine)
    return map_partitions(pack_pairs, verify, "node long, parent long, n_links long")


def _count_parts(df: DataFrame, key: Sequence[str], part_size: int) -> DataFrame:
    return aggregate(
        df, key, {"n_rows": "count(*)", "n_parts": f"ceil(count(*) / {part_size})"}
    )


def _split_into_parts(df: DataFrame, key: Sequence[str], member_col: str) -> DataFrame:
    """Hash-partition each key's `member_col` values into `n_parts` buckets and collect each bucket as `members`."""
    bucketed = df.withColumn("part", expr(f"pmod(xxhash64({member_col}), n_parts)"))
    return aggregate(
        bucketed, [*key, "n_parts", "part"], {"members": f"collect_list({member_col})"}
    )


def _angle(left: str, right: str) -> str:
    """Build SQL for the angle between two unit vectors, using the chord length for accuracy near zero."""
    squared_diffs = f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))"
    return f"2 * asin(sqrt(aggregate({squared_diffs}, 0D, (so_far, square) -> so_far + square)) / 2)"
