"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, and max pooling.

A word's vector is the sum of the hashed embeddings of the word and its prefixes, so out-of-vocabulary forms stay
close to their stem. Max pooling lets a single phrase determine the score regardless of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex

from spindlecast.llm.words import IdLists, WordEncoder

_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_PREFIX_LENGTHS = (4, 5, 6, None)
_HASHES_PER_WORD = len(_PREFIX_LENGTHS)
_PADDING = 0
_WINDOW_BATCH_SIZE = 4096

# Quantizing weights to this step makes convolution sums exact in float32, so a score depends only on its text.
_WEIGHT_STEP = 2.0**-8


@dataclass(frozen=True)
class CnnSettings:
    buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    seed: int = 0


class TextCnn:
    """Scores texts from 0 to 1. The score is constant before `fit` or after fitting on a single class."""

    def __init__(self, settings: CnnSettings = CnnSettings()):
        self.settings = settings
        self._span = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # All filters share one matrix; narrower filters are masked to zero beyond their width.
        self._in_width = (
            np.arange(self._span * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.filters = np.zeros(self._in_width.shape, np.float32)
        self.filter_biases = np.zeros(len(widths))
        self.weights = np.zeros(len(widths))
        self.bias = np.array([-2.0])
        self._words = WordEncoder(self._hash_words)

    def score(self, texts: pa.Array) -> np.ndarray:
        pooled = np.array(
            [self._pool(word_ids)[0] for word_ids in self.encode(texts)]
        ).reshape(-1, len(self.filters))
        return self._classify(pooled)[1]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as one row of embedding ids per word, padded so filters of every width cover each word."""
        left_pad = np.full((self._span - 1) * _HASHES_PER_WORD, _PADDING, np.int32)
        right_pad = np.full(self._span * _HASHES_PER_WORD, _PADDING, np.int32)
        id_lists = self._words.encode(texts).split()
        return [
            np.concatenate([left_pad, ids, right_pad]).reshape(-1, _HASHES_PER_WORD)
            for ids in id_lists
        ]

    def fit(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> Self:
        """Train on encoded texts and their 0/1 labels by backpropagating the logistic loss."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        self._words = WordEncoder(self._hash_words)
        if len(set(labels)) < 2:
            self.bias[:] = 2 if labels.any() else -2
            return self
        self._initialize(examples, labels, rng)
        optimizer = _Adam([self.filters, self.filter_biases, self.weights, self.bias])
        n_steps = max(
            settings.min_steps, settings.epochs * len(labels) // settings.batch_size
        )
        for step in range(n_steps):
            batch, lr_scale = (
                rng.integers(len(labels), size=settings.batch_size),
                1 - step / n_steps,
            )
            dense_grads, embedding_ids, embedding_grads = self.gradients(
                [examples[i] for i in batch], labels[batch]
            )
            optimizer.step(dense_grads, lr_scale * settings.learning_rate)
            np.subtract.at(
                self.embeddings,
                embedding_ids,
                lr_scale * settings.embedding_rate * embedding_grads,
            )
            self.embeddings[_PADDING] = 0
        for weights in (self.embeddings, self.filters):
            weights[:] = np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP
        return self

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean loss.

        Returns the dense gradients (filters, filter biases, weights, bias), the embedding ids, and their gradients.
        """
        pooled, starts = zip(*map(self._pool, examples))
        # Max pooling routes the gradient only to each filter's argmax window.
        ids = np.array(
            [
                word_ids[start[:, None] + np.arange(self._span)]
                for word_ids, start in zip(examples, starts)
            ]
        )
        windows = (
            self.embeddings[ids].sum(axis=3).reshape(len(examples), *self.filters.shape)
        )
        features, scores = self._classify(np.array(pooled))
        errors = (scores - labels) / len(labels)
        pool_grads = (errors[:, None] * self.weights * (features > 0)).astype(
            np.float32
        )
        filter_grads = np.einsum("bf,bfi->fi", pool_grads, windows) * self._in_width
        embed_grads = (pool_grads[:, :, None] * self.filters).reshape(
            *ids.shape[:3], 1, -1
        )
        return (
            [
                filter_grads,
                pool_grads.sum(axis=0),
                errors @ features,
                errors.sum(keepdims=True),
            ],
            ids,
            embed_grads,
        )

    def _initialize(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Initialize one embedding dimension to each word's label association, with unit weight in every filter.

        With purely random weights, max pooling selects an arbitrary word, and the network overfits to rare words long
        before it learns the few predictive ones.
        """
        doc_freqs = np.zeros((2, len(self.embeddings)))
        for word_ids, label in zip(examples, labels):
            doc_freqs[label, word_ids.ravel()] += 1
        seen_ids = np.flatnonzero(doc_freqs.any(axis=0))
        self.embeddings[seen_ids] = rng.normal(
            0, 0.02, (len(seen_ids), self.settings.dimensions)
        )
        self.embeddings[:, 0] = _wilson_excess_rate(
            labels.mean(), doc_freqs[1], doc_freqs.sum(axis=0)
        )
        self.embeddings[_PADDING] = 0
        self.filters[:] = rng.normal(0, 0.1, self.filters.shape) * self._in_width
        self.filters[:, 0] = 1
        self.weights[:] = rng.uniform(0, 4 / len(self.weights), len(self.weights))

    def _pool(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation over the text and the start index of that window."""
        filter_ids = np.arange(len(self.filters))
        pooled = np.full(len(self.filters), -np.inf)
        best_starts = np.zeros(len(self.filters), np.int64)
        for start in range(0, len(word_ids) - self._span + 1, _WINDOW_BATCH_SIZE):
            chunk = word_ids[start : start + _WINDOW_BATCH_SIZE + self._span - 1]
            vectors = self.embeddings.take(chunk.T, axis=0).sum(axis=0)
            n_windows = len(vectors) - self._span + 1
            activations = (
                self.filters
                @ np.hstack([vectors[i : i + n_windows] for i in range(self._span)]).T
            )
            argmax = activations.argmax(axis=1)
            best_starts = np.where(
                activations[filter_ids, argmax] > pooled, start + argmax, best_starts
            )
            pooled = np.maximum(pooled, activations[filter_ids, argmax])
        return pooled, best_starts

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = (features * self.weights).sum(axis=1) + self.bias
        return features, np.exp(-np.logaddexp(0, -logits))

    def _hash_words(self, tokens: Sequence[str]) -> IdLists:
        n_buckets = self.settings.buckets - 1
        return IdLists.of(
            [
                1 + crc32(word[:length].encode(), length or 0) % n_buckets
                for word in _WORD.findall(token.lower())
                for length in _PREFIX_LENGTHS
            ]
            for token in tokens
        )


def _wilson_excess_rate(
    base_rate: float, successes: np.ndarray, trials: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval, rescaled from [base_rate, 1] to [0, 1] and clipped at 0."""
    margin = z * np.sqrt(
        successes * (trials - successes) / trials.clip(min=1) + z * z / 4
    )
    lower_bound = (successes + z * z / 2 - margin) / (trials + z * z)
    return ((lower_bound - base_rate) / (1 - base_rate)).clip(min=0)


class _Adam:
    """The Adam optimizer (Kingma and Ba). Updates parameters in place."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        betas: tuple[float, float] = (0.9, 0.999),
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._decays, self._n_steps = np.array(betas), 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self._n_steps += 1
        ema_weights = 1 - self._decays
        bias_correction = 1 - self._decays**self._n_steps
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += ema_weights[0] * (gradient - first_moment)
            second_moment += ema_weights[1] * (gradient**2 - second_moment)
            param -= (
                lr
                * (first_moment / bias_correction[0])
                / (np.sqrt(second_moment / bias_correction[1]) + 1e-8)
            )
