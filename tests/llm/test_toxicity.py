"""Toxicity classifier tests, using made-up words as placeholders for toxic terms."""

import numpy as np
import pyarrow as pa
import pytest

from spindlecast.llm import queries
from spindlecast.llm.text_cnn import CnnSettings, TextCnn
from spindlecast.llm.toxicity import (
    ToxicityModel,
    best_threshold,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, toxic int"
SMALL_CNN_SETTINGS = CnnSettings(buckets=2**16)


def generate_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, 15)} {phrase} {generate_text(-seed, 15)}"


def fit_text_cnn(texts: list[str], labels: list[int]) -> TextCnn:
    network = TextCnn(SMALL_CNN_SETTINGS)
    return network.fit(network.encode(pa.array(texts)), np.array(labels))


@pytest.fixture(scope="module")
def network():
    return fit_text_cnn(
        [
            generate_text_with_phrase(seed, "zorblax" * (seed % 2))
            for seed in range(200)
        ],
        [0, 1] * 100,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = TextCnn(CnnSettings(buckets=64, widths=(3,), filters_per_width=4))
    parameters = [
        network.filters,
        network.filter_biases,
        network.weights,
        network.bias,
        network.embeddings,
    ]
    for parameter in parameters:
        parameter[:] = rng.normal(0, 0.2, parameter.shape)
    texts = pa.array(["alpha beta gamma delta", "epsilon zeta"])
    labels = np.array([1, 0])
    dense_grads, row_indices, row_grads = network.gradients(
        network.encode(texts), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_perturbed_loss(parameter: np.ndarray, step: np.ndarray) -> float:
        parameter += step
        scores = network.score(texts)
        parameter -= step
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for parameter, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        step = rng.normal(0, 2e-4, parameter.shape)
        central_difference = (
            compute_perturbed_loss(parameter, step)
            - compute_perturbed_loss(parameter, -step)
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=0.02)


def test_wider_filters_learn_toxic_phrase_of_non_toxic_words():
    texts = [
        generate_text_with_phrase(
            seed, "gribble snarf" if seed % 2 else "snarf ba de fi gribble"
        )
        for seed in range(900)
    ]
    scores = fit_text_cnn(texts[:800], [0, 1] * 400).score(pa.array(texts[800:]))
    assert ((scores >= 0.5) == [0, 1] * 50).mean() >= 0.95


def test_detects_toxic_word_regardless_of_position_case_or_inflection(network):
    long_text = generate_text(3, 50_000)
    scores = network.score(
        pa.array(
            [
                long_text,
                f"{long_text} ZORBLAX!!",
                generate_text_with_phrase(999, "zorblaxes"),
                "",
            ]
        )
    )
    assert (scores >= 0.5).tolist() == [False, True, True, False]


def test_threshold_changes_from_default_only_with_sufficient_evidence():
    def make_histogram(*scores: int) -> np.ndarray:
        return np.bincount(scores, minlength=10)

    assert best_threshold(make_histogram(0, 0, 1), make_histogram(3, 3, 3, 9)) == 0.3
    assert best_threshold(make_histogram(0, 6, 6, 6), make_histogram(9, 9)) == 0.7
    assert (
        best_threshold(make_histogram(0, 0, 1), make_histogram(3, 9))
        == best_threshold(make_histogram(0), make_histogram(9))
        == 0.5
    )


def test_language_affects_threshold_but_not_score(spark, network):
    toxic_text = generate_text_with_phrase(1, "zorblax")
    rows = [
        (None, toxic_text, "lax"),
        (1, toxic_text, None),
        (1, toxic_text, "other"),
        *((2, text, None) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, DOCS).repartition(3),
        "score",
        "threshold",
        "flagged",
    )
    model = ToxicityModel(network, {"lax": 1.0})
    scored = collect_sorted(score_toxicity(docs, model))
    assert len({row.score for row in scored[:3]}) == 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.flagged for row in scored] == [False, True, True] + [False] * len(
        EDGE_CASE_TEXTS
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in collect_sorted(filtered_df)
    ] == [None] + [2] * len(EDGE_CASE_TEXTS)


def test_training_deduplicates_texts_and_respects_row_and_byte_limits(
    spark, monkeypatch
):
    class_counts = []
    monkeypatch.setattr(
        TextCnn,
        "fit",
        lambda _, examples, labels: class_counts.append(np.bincount(labels).tolist()),
    )
    texts = (
        [f"text {i:05}" for i in range(100)] + ["rude words"] * 50 + ["huge " * 1000]
    )
    docs = create_small_df(
        spark, [(i, text, "en") for i, text in enumerate(texts)], DOCS
    )
    labels_df = create_small_df(
        spark,
        [(i, int(i >= 100)) for i in range(len(texts))] * 2 + [(0, None), (None, 1)],
        LABELS,
    )
    fit_toxicity(
        docs, labels_df, max_rows=20, max_bytes=1000, settings=SMALL_CNN_SETTINGS
    )
    fit_toxicity(
        docs, labels_df, max_rows=20, max_bytes=100, settings=SMALL_CNN_SETTINGS
    )
    assert class_counts == [[10, 1], [5, 1]]


def test_empty_labels_flag_nothing_and_empty_input_returns_no_rows(spark):
    docs = create_small_df(spark, [(1, "words", "en")], DOCS)
    model = fit_toxicity(
        docs, create_small_df(spark, [], LABELS), settings=SMALL_CNN_SETTINGS
    )
    assert drop_toxic(docs, model).count() == 1
    assert score_toxicity(create_small_df(spark, [], DOCS), model).isEmpty()
