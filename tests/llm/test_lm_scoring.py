import math
import statistics
from collections import Counter
from itertools import compress

import pytest
import regex

from spindlecast.llm import queries
from spindlecast.llm.lm_scoring import cross_entropy_difference
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, in_target boolean"
END = " end"


def reference_losses(rows: list[tuple], order: int) -> list[tuple[int, float, float]]:
    """Compute each row's token count and mean target and background losses using in-memory n-gram models."""
    token_pattern = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\x09-\x0D\x20]+"
    texts = [regex.findall(token_pattern, (text or "").lower()) for _, text, _ in rows]
    target_mask = [bool(row[2]) for row in rows]
    target_counts = Counter(
        word
        for text, in_target in zip(texts, target_mask)
        if in_target
        for word in text
    )
    vocabulary = {word for word, count in target_counts.items() if count >= 2}
    masked = [
        [
            word if word in vocabulary else f" unknown {word[0].isalnum()}"
            for word in text
        ]
        for text in texts
    ]
    padded = [[END] * (order - 1) + text + [END] for text in masked]
    doc_ngrams = [
        [tuple(text[end - order : end]) for end in range(order, len(text) + 1)]
        for text in padded
    ]

    def compute_losses(train_mask: list[bool]) -> list[float]:
        train_ngrams = [
            ngram[-n:]
            for ngrams in compress(doc_ngrams, train_mask)
            for ngram in ngrams
            for n in range(1, order + 1)
        ]
        ngram_counts = Counter(train_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in train_ngrams)

        def compute_token_loss(ngram: tuple, self_count: int) -> float:
            probability = (ngram_counts[ngram[-1:]] - self_count + 1) / (
                context_counts[()] - self_count + len(vocabulary) + 3
            )
            for suffix in (ngram[-n:] for n in range(2, order + 1)):
                if context_counts[suffix[:-1]] > self_count:
                    probability = (
                        probability
                        + (ngram_counts[suffix] - self_count)
                        / (context_counts[suffix[:-1]] - self_count)
                    ) / 2
            return -math.log2(probability)

        return [
            statistics.fmean(compute_token_loss(ngram, in_train) for ngram in ngrams)
            for ngrams, in_train in zip(doc_ngrams, train_mask)
        ]

    return list(
        zip(
            map(len, texts),
            compute_losses(target_mask),
            compute_losses([True] * len(rows)),
        )
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_implementation(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 * seed, ["a", "b", "c"]) for seed in range(20)),
        *[generate_text(1, 40)] * 12,
    ]
    rows = [
        (i, text, [True, False, None][i % 3])
        for i, text in enumerate([*texts, generate_text(2, 20_000)])
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(4),
        "block",
        "score",
        "n_tokens",
        "token",
    )
    scored = collect_sorted(cross_entropy_difference(docs, order=order))
    for row, (n_tokens, target_loss, background_loss) in zip(
        scored, reference_losses(rows, order), strict=True
    ):
        assert row[1:] == pytest.approx(
            (n_tokens, target_loss, background_loss, target_loss - background_loss)
        )


def test_vocabulary_includes_word_seen_twice_in_large_target_corpus(spark):
    rows = [(0, "rare", False), (1, "unseen", False), (2, "rare rare", True)]
    rows += [(i, "a b " * 110_000, True) for i in range(3, 13)]
    rare, unseen, *_ = collect_sorted(
        cross_entropy_difference(
            create_small_df(spark, rows, SCHEMA).repartition(4), order=1
        )
    )
    n_tokens = 2_200_002
    n_end_tokens = 11
    vocab_size = 6
    for row, count in ((rare, 2), (unseen, 0)):
        token_losses = [
            -math.log2((frequency + 1) / (n_tokens + n_end_tokens + vocab_size))
            for frequency in (count, n_end_tokens)
        ]
        assert row.target_loss == pytest.approx(statistics.fmean(token_losses))


def test_trigrams_are_exact_when_three_ids_exceed_64_bits(spark):
    n_texts, length = 270, 10_000
    words_expr = f"transform(sequence(1, {length}), i -> concat('w', id % {n_texts} * {length} + i))"
    docs = spark.range(2 * n_texts).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text", "true AS in_target"
    )
    total = 2 * n_texts * (length + 1) - 1 + n_texts * length + 3
    first_probs = (2 / total, 1 / (2 * n_texts - 1))
    inner_probs = (2 / total, 1)
    end_probs = (2 * n_texts / total, 1)
    token_probs = [first_probs, *[inner_probs] * (length - 1), end_probs]
    expected_loss = statistics.fmean(
        -math.log2(unigram_prob / 4 + 3 * conditional_prob / 4)
        for unigram_prob, conditional_prob in token_probs
    )
    scored = cross_entropy_difference(docs, order=3).collect()
    assert [row.target_loss for row in scored] == pytest.approx(
        [expected_loss] * 2 * n_texts, rel=1e-11
    )


def test_handles_long_words_and_blocks_without_tokens(spark):
    for texts in (["y" * 99, "y" * 99, "y" * 100], ["", None]):
        rows = [(i, text, True) for i, text in enumerate(texts)]
        scored = collect_sorted(
            cross_entropy_difference(create_small_df(spark, rows, SCHEMA))
        )
        assert [row[1:4] for row in scored] == list(
            map(pytest.approx, reference_losses(rows, 2))
        )


def test_handles_empty_target_null_ids_and_empty_input(spark):
    rows = [(None, "a b", None), (1, "a", False), (1, "a", False)]
    scored = collect_sorted(
        cross_entropy_difference(create_small_df(spark, rows, SCHEMA))
    )
    assert [row.doc_id for row in scored] == [None, 1, 1]
    assert [row.target_loss for row in scored] == pytest.approx([math.log2(3)] * 3)
    assert cross_entropy_difference(create_small_df(spark, [], SCHEMA)).isEmpty()
