import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

from spindlecast.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_near_duplicates(seed: int, n_copies: int) -> list[str]:
    rng = random.Random(seed)
    words = generate_text(seed, 200).split()
    edit_positions = [rng.randrange(len(words)) for _ in range(n_copies)]
    return [
        " ".join([*words[:position], f"edit{position}", *words[position + 1 :]])
        for position in edit_positions
    ]


@pytest.mark.parametrize(("max_distance", "longest_list"), [(2, 1024), (2, 1), (4, 8)])
def test_groups_match_brute_force_pairwise_comparison(
    spark, max_distance, longest_list
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(1, 60),
        *generate_near_duplicates(2, 20),
        *[generate_text(3, 30)] * 40,
        generate_text(3, 30).upper(),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() == max_distance
        for a, b in edges
    )
    roots = reference_connected_components(range(len(texts)), edges)
    docs = with_conflicting_columns(
        documents(spark, texts), "bits", "fingerprint", "component_id", "node"
    )
    assert collect_sorted(simhash_groups(docs, 3, max_distance, longest_list)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def test_fingerprint_uses_all_shingles_of_long_text():
    text = generate_text(4, 66_000) + " again and again" * 3000
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = generate_text(5, 50)
    text_b = generate_text(6, 50)
    docs = documents(
        spark,
        [text_a, text_a, text_a, text_a, text_b, None, ""],
        ids=[4, 4, 9, None, None, 7, 8],
    )
    groups = [
        (row.doc_id, row.component_id) for row in collect_sorted(simhash_groups(docs))
    ]
    assert set(groups[:2]) == {(None, 4), (None, None)} and groups[2:] == [
        (4, 4),
        (4, 4),
        (7, 7),
        (8, 7),
        (9, 4),
    ]
    input_df = with_conflicting_columns(docs, "doc", "kept", "n_rows", "_rank")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        (4, text_a),
        (7, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
