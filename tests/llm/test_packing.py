import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spindlecast.llm import queries
from spindlecast.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec
from spindlecast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from spindlecast.llm.packing_plan import (
    PackingPattern,
    enumerate_exact_fits,
    find_underfilled_chunks,
    nonnegative_least_squares,
    plan_windows,
    solve_packing_patterns,
)
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

HISTOGRAMS = st.lists(
    st.just(0) | st.integers(0, 50) | st.integers(0, 10**9), min_size=1, max_size=40
)
PIECES_SCHEMA = "doc_id long, start long, length long"


def reference_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@given(HISTOGRAMS)
@settings(deadline=None, derandomize=True)
def test_plan_assigns_each_chunk_once_within_window_size(counts):
    assigned_counts = Counter()
    for sizes, repeats in plan_windows(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(sizes) <= len(counts)
        for size in sizes:
            assigned_counts[size] += repeats
    assert [assigned_counts[size] for size in range(1, len(counts) + 1)] == counts


@given(HISTOGRAMS)
@settings(deadline=None, derandomize=True)
def test_nnls_solution_satisfies_kkt_conditions(counts):
    combinations = enumerate_exact_fits(len(counts))
    matrix = np.array(
        [np.bincount(row, minlength=len(counts) + 1)[1:] for row in combinations]
    ).T
    solution = nonnegative_least_squares(combinations, np.array([0, *counts]))
    gradient = matrix.T @ (counts - matrix @ solution)
    tolerance = 1e-6 * max(counts)
    assert (
        (solution >= 0).all()
        and (gradient <= tolerance).all()
        and (gradient[solution > 0] >= -tolerance).all()
    )


def test_least_squares_finds_exact_packing_missed_by_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    patterns, residual = solve_packing_patterns(histogram)
    assert patterns == [((4, 3, 3), 600)] and not residual.any()


def test_sequences_contain_each_document_token_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(40)),
        generate_text(1, 3000),
    ]
    window = 64
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(documents(spark, texts), BytePairCodec(), window), window
    )
    sequences = collect_sorted(assemble_sequences(assigned_df, window, pad_id=7))
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(
        ids[row.n_tokens :] == [7] * (window - row.n_tokens)
        for row, ids in zip(sequences, token_ids)
    )
    reconstructed = [[] for _ in texts]
    for chunk in sorted(assigned_df.collect()):
        reconstructed[chunk.doc_id] += token_ids[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert reconstructed == reference_token_ids(texts)
    assert sum(row.n_tokens for row in sequences) == sum(map(len, reconstructed))


def test_packs_corpus_contiguously_with_under_one_percent_padding(spark, sample_folder):
    docs = collect_sorted(queries.read_table(spark, sample_folder, "documents"))
    tokens_by_doc = dict(
        zip((doc.doc_id for doc in docs), reference_token_ids(doc.text for doc in docs))
    )
    chunks = queries.packed_pieces(spark, sample_folder).toPandas()
    for chunk in chunks.itertuples():
        expected_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(tokens_by_doc[chunk.doc_id]),
        )
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = chunks.sort_values([group_col, offset_col])
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert sequence_lengths.sum() == sum(map(len, tokens_by_doc.values()))
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048


def test_reports_underfilled_chunks_only_when_splitting_can_save_windows():
    full = PackingPattern((5, 5), 1000)
    underfilled = PackingPattern((4, 4), 100)
    assert find_underfilled_chunks(
        [full, underfilled], 10, max_padding=0.01
    ).tolist() == [0, 0, 0, 0, 200, 0, 0, 0, 0, 0, 0]
    assert not find_underfilled_chunks([full, underfilled], 10, max_padding=0.02).any()
    assert not find_underfilled_chunks(
        [PackingPattern((6,), 2)], 10, max_padding=0
    ).any()
    assert not find_underfilled_chunks([], 10, max_padding=0).any()


@pytest.mark.parametrize("share_of_window", [0.37, 0.55, 0.9])
def test_splits_poorly_fitting_duplicates_to_reduce_padding(spark, share_of_window):
    texts = [generate_text(5, 120)] * 3000 + [None, "one"]
    tokens_by_text = dict(zip(texts[-3:], reference_token_ids(texts[-3:])))
    window = round(len(tokens_by_text[texts[0]]) / share_of_window)
    chunks = sorted(
        pack_documents(documents(spark, texts), BytePairCodec(), window).collect()
    )
    reconstructed = [[] for _ in texts]
    sequence_lengths = Counter()
    for chunk in chunks:
        assert (chunk.start, 4 * chunk.length) == (
            len(reconstructed[chunk.doc_id]),
            len(chunk.ids),
        )
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert reconstructed == [tokens_by_text[text] for text in texts] and len(
        chunks
    ) < 2 * len(texts)
    assert max(
        sequence_lengths.values()
    ) <= window and sequence_lengths.total() > 0.97 * window * len(sequence_lengths)


def test_does_not_split_documents_when_padding_is_unlimited(spark):
    text = generate_text(5, 20)
    window = len(reference_token_ids([text])[0]) * 3 // 2
    packed_df = pack_documents(
        documents(spark, [text] * 30), BytePairCodec(), window, max_padding=1
    )
    assert collect_sorted_tuples(packed_df, "start", "offset") == [(0, 0)] * 30


def test_duplicate_and_null_key_chunks_get_unique_positions_regardless_of_partitioning(
    spark,
):
    chunks_df = create_small_df(
        spark, [(1, 0, 5)] * 30 + [(None, 0, 3)] * 9 + [(2, None, 10)], PIECES_SCHEMA
    )
    input_df = with_conflicting_columns(
        chunks_df, "size", "rank", "piece", "sequence_id"
    )
    single_partition, multi_partition = (
        collect_sorted_tuples(
            assign_chunks_to_sequences(input_df.repartition(n), 10),
            "length",
            "sequence_id",
            "offset",
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition and len(set(single_partition)) == 40
    assert max(sequence_id for _, sequence_id, _ in single_partition) + 1 == 15 + 3 + 1


def test_empty_input_returns_no_rows_and_invalid_chunk_lengths_raise(spark):
    assert queries.packing_manifest(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            create_small_df(spark, [(1, 0, 11), (2, 0, None)], PIECES_SCHEMA), 10
        )
