"""Spherical-cap filters from random product codes, based on Becker, Ducas, Gama and Laarhoven.

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. Similar vectors are likely
to share a filter and dissimilar ones are not. Each direction concatenates one codeword from each of a few blocks, so
the few filters that a vector passes can be enumerated without evaluating the millions of others.
"""

import math
from functools import lru_cache

import numpy as np

from spindlecast.llm.words import lengths_to_offsets, concat_ranges

_BLOCKS = 3
_MIN_BLOCK_SIZE = 22

# Expected number of filters that a vector passes per code.
_FILTERS_PER_CODE = 4

# Number of random pairs used to estimate a code's collision probability.
_TRIAL_PAIRS = 2000


class ProductCode:
    """A product code of `words ** 3` random directions. A random rotation is applied to avoid worst-case inputs."""

    def __init__(self, dimension: int, n_codewords: int, rng: np.random.Generator):
        block_length = max(math.ceil(dimension / _BLOCKS), _MIN_BLOCK_SIZE)
        rotation, _ = np.linalg.qr(
            rng.standard_normal((_BLOCKS * block_length, dimension))
        )
        subcodes = l2_normalize(
            rng.standard_normal((_BLOCKS, n_codewords, block_length))
        ) / math.sqrt(_BLOCKS)
        self.words = n_codewords
        self.block_directions = (
            subcodes @ rotation.reshape(_BLOCKS, block_length, dimension)
        ).astype(np.float32)
        self.threshold = _cap_height(
            _BLOCKS * block_length, _FILTERS_PER_CODE / n_codewords**_BLOCKS
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest filter for each unit vector."""
        return np.ravel_multi_index(
            self._block_scores(vectors).argmax(axis=2), (self.words,) * _BLOCKS
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for all filters each unit vector passes, or its nearest if it passes none.

        Codewords are chosen block by block. A prefix is pruned once the best scores in the remaining blocks cannot
        reach the threshold, so every remaining prefix leads to a result.
        """
        scores = self._block_scores(vectors)
        max_scores = scores.max(axis=2, keepdims=True)
        slack = (max_scores.sum(axis=0) - self.threshold).clip(min=0)
        rows = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        margin = slack[:, 0]
        for score_gap in max_scores - scores:
            candidate_rows, codeword = np.nonzero(score_gap <= slack)
            n_candidates = np.bincount(candidate_rows, minlength=len(vectors))
            prefix = np.repeat(np.arange(len(rows)), n_candidates[rows])
            codeword = codeword[
                concat_ranges(
                    lengths_to_offsets(n_candidates)[rows], n_candidates[rows]
                )
            ]
            margin = margin[prefix] - score_gap[rows[prefix], codeword]
            prefix = prefix[margin >= 0]
            codeword = codeword[margin >= 0]
            margin = margin[margin >= 0]
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * self.words + codeword
        return rows, filter_ids

    def _block_scores(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype(np.float32) @ self.block_directions.transpose(0, 2, 1)


@lru_cache(maxsize=4)
def product_codes(
    dimension: int, n_filters: int, min_cosine: float, recall: float, seed: int
) -> list[ProductCode]:
    """Build enough independent codes of about `n_filters` filters each to reach `recall` for pairs at `min_cosine`.

    The code size is reduced if the per-code collision probability is too low. The result is deterministic.
    """
    n_codewords = max(4, math.ceil(n_filters ** (1 / _BLOCKS)))

    def build_code(index: int) -> ProductCode:
        return ProductCode(dimension, n_codewords, np.random.default_rng([seed, index]))

    while (
        prob := _estimate_collision_probability(build_code(0), dimension, min_cosine)
    ) < 0.1 and n_codewords > 4:
        n_codewords = max(4, n_codewords // 2)
    return [
        build_code(index)
        for index in range(
            math.ceil(math.log(1 - recall) / math.log(1 - min(prob, 0.9)))
        )
    ]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize to unit length, scaling by the largest absolute component first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimension: int, area_fraction: float) -> float:
    """Return the inner product threshold whose spherical cap covers `area_fraction` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(area, area_fraction * area[-1])])


def _estimate_collision_probability(
    code: ProductCode, dimension: int, cosine: float
) -> float:
    if dimension == 1:
        return 1.0
    base, orthogonal = np.random.default_rng(0).standard_normal(
        (2, _TRIAL_PAIRS, dimension)
    )
    base = l2_normalize(base)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    decoded = map(
        code.decode, (base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
    )
    collisions = np.intersect1d(
        *(filter_ids * _TRIAL_PAIRS + rows for rows, filter_ids in decoded)
    )
    return max(len(np.unique(collisions % _TRIAL_PAIRS)), 1) / _TRIAL_PAIRS
