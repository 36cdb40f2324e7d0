import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spindlecast.llm import queries, words
from spindlecast.llm.bpe import (
    DEFAULT_VOCABULARY,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from spindlecast.llm.merges import Merges
from spindlecast.llm.words import IdLists
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"

# Merge rules for a three-symbol alphabet, lowest rank first. Some only apply after a higher-ranked merge.
PAIRS = [(5, 0), (0, 1), (0, 0), (5, 5), (4, 4), (1, 2), (2, 2), (3, 8), (6, 6)]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, BYTE_VOCABULARY])
def codec_and_library(request):
    return BytePairCodec(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def merged_by_scanning(symbols: list[int]) -> list[int]:
    while candidates := [
        (PAIRS.index(pair), i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in PAIRS
    ]:
        rank, position = min(candidates)
        symbols = [*symbols[:position], rank + 3, *symbols[position + 2 :]]
    return symbols


@given(
    st.lists(
        st.lists(st.integers(0, 2), max_size=20)
        | st.lists(st.integers(0, 2), min_size=120, max_size=140)
    )
)
@settings(deadline=None, derandomize=True)
def test_merges_leftmost_lowest_rank_pair_first(symbol_lists):
    merges = Merges(
        {pair: rank for rank, pair in enumerate(PAIRS)}, range(3, 3 + len(PAIRS))
    )
    merged = merges.apply(IdLists.of(symbol_lists))
    assert [ids.tolist() for ids in merged.split()] == list(
        map(merged_by_scanning, symbol_lists)
    )


@given(
    st.lists(
        st.text() | st.text("aAbéÉsStß'.!,1 \n") | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
@settings(deadline=None, derandomize=True)
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(pa.array(texts, pa.string())).to_arrow()
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_very_long_word_matches_reference_tokenizer(codec_and_library):
    codec, reference = codec_and_library
    word = "".join(filter(str.isalpha, generate_text(1, 25_000)))
    assert (
        codec.encode(pa.array([word])).ids.tolist()
        == reference.encode(word, add_special_tokens=False).ids
    )


def test_full_cache_does_not_affect_encoding(codec_and_library, monkeypatch):
    codec, reference = codec_and_library
    monkeypatch.setattr(words, "_MOST_CACHED_WORDS", 20)
    for text in (generate_text(seed, 60) for seed in range(4)):
        assert (
            codec.encode(pa.array([text])).ids.tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_byte_vocabulary_round_trips_text(spark):
    codec = BytePairCodec(get_tokenizer_path(BYTE_VOCABULARY))
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 500), generate_text(2, 500)]
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, texts), "ids", "decoded"), codec
    )
    assert [
        row.decoded for row in collect_sorted(decode_documents(encoded, codec))
    ] == [text or "" for text in texts]


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    codec = BytePairCodec()
    encoded = create_small_df(
        spark,
        [(None, None), (1, [0, None, -5, 10**6, 1]), (1, [])],
        "doc_id long, ids array<int>",
    )
    assert set(decode_documents(encoded, codec).collect()) == {
        (None, ""),
        (1, '! "'),
        (1, ""),
    }
    assert encode_documents(documents(spark, []), codec).isEmpty()


def test_token_digests_match_reference_tokenizer(spark, tiny_folder):
    reference = Tokenizer.from_file(get_tokenizer_path(DEFAULT_VOCABULARY))

    def compute_digests(doc) -> tuple:
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = collect_sorted(queries.read_table(spark, tiny_folder, "documents"))
    assert collect_sorted(queries.token_digests(spark, tiny_folder)) == list(
        map(compute_digests, docs)
    )
