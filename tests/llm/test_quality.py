import random
import re
from collections import Counter

import pytest

from spindlecast.llm import queries
from spindlecast.llm.quality import (
    Rule,
    drop_low_quality,
    fit_label_model,
    judge_quality,
)
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Deliberately corrupted text that mimics low-quality web crawl data.
LOW_QUALITY_TEXTS = (
    " | ".join(generate_text(1, 60).split()),
    "$$$ ".join(generate_text(2, 60).split()),
    "!! ".join(generate_text(3, 60).upper().split()),
    " ".join(word for word in generate_text(4, 8).split() for _ in range(6)),
)


def plain_signals(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=length))
        for length in range(0, 90, 3)
    ]
    passage = " ".join(f"p{i}" for i in range(9))
    boundary_texts = [
        f"{passage} {generate_text(5, n)} {passage}" for n in (41, 42)
    ] + [generate_text(6, 19), generate_text(6, 20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS,
        *small_vocab_texts,
        *boundary_texts,
        generate_text(7, 60_000) + " " + generate_text(7, 100),
        "a " * 30_000,
    ]
    results = collect_sorted(
        judge_quality(
            with_conflicting_columns(
                documents(spark, texts), "n_words", "votes", "kept", "quality"
            )
        )
    )
    assert [row[1:7] for row in results] == list(map(plain_signals, texts))
    assert [row.base_failed for row in results[-6:]] == [
        True,
        False,
        True,
        False,
        False,
        True,
    ]
    assert results[-3].kept and results[-2].kept
    assert not any(row.kept for row in results if row.base_failed)


def test_tolerates_single_rule_violation_but_rejects_low_quality_text(spark):
    repeated_lines_text = generate_text(8, 90) + "\nSing along." * 3
    texts = [
        repeated_lines_text,
        *LOW_QUALITY_TEXTS,
        *(generate_text(seed, 80) for seed in range(20)),
    ]
    results = collect_sorted(judge_quality(documents(spark, texts)))
    assert results[0].objections == ["repeated_lines"]
    assert [row.kept for row in results] == [True, False, False, False, False] + [
        True
    ] * 20


@pytest.mark.parametrize(("n_clean", "n_junk"), [(30, 0), (0, 8), (3, 20)])
def test_predictions_are_robust_to_class_imbalance(spark, n_clean, n_junk):
    texts = [generate_text(seed % 2, 80) for seed in range(n_clean)] + [
        *LOW_QUALITY_TEXTS
    ] * n_junk
    results = collect_sorted(judge_quality(documents(spark, texts)))
    assert [row.kept for row in results] == [True] * n_clean + [False] * len(
        LOW_QUALITY_TEXTS
    ) * n_junk


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]
    true_labels = rng.choices([1, -1], k=6000)
    votes = [
        [
            rng.choice([0, 1, 1]) * (y if rng.random() < accuracy else -y)
            for accuracy in accuracies
        ]
        for y in true_labels
    ]
    rules = [
        Rule(str(i), f"said[{i}] < 0", f"said[{i}] > 0") for i in range(len(accuracies))
    ]
    model = fit_label_model(
        create_small_df(
            spark, [(row_votes,) for row_votes in votes], "said array<int>"
        ),
        rules,
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)


def test_filter_preserves_columns_duplicates_and_null_ids(spark):
    clean_text = generate_text(9, 80)
    docs = with_conflicting_columns(
        documents(
            spark,
            [clean_text, clean_text, clean_text, LOW_QUALITY_TEXTS[0], None],
            [1, 1, None, 2, 3],
        ),
        "doc",
        "digest",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted(filtered_df)] == [None, 1, 1]


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(documents(spark, [])).isEmpty()


def test_predictions_match_held_out_labels(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    predictions_df = (
        queries.quality_verdicts(spark, sample_folder)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(kept = is_good))").first()[0] >= 0.99
