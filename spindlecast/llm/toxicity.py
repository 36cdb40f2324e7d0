"""Score documents for toxicity with a convolutional classifier, and flag them by thresholds calibrated per language.

The network is trained on a bounded sample of the labelled documents and then applied to the full text of every
document. Scores depend only on the text; the language selects the decision threshold.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from spindlecast.functions.columns import aggregate
from spindlecast.llm.joins import join_to_texts
from spindlecast.llm.tasks import ship_library, text_slices, sanitize_text
from spindlecast.llm.text_cnn import CnnSettings, TextCnn
from spindlecast.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Distinct labelled texts are hashed into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 8

_ROW_BATCH_SIZE = 256

# Thresholds are multiples of 1 / _SCORE_BINS.
_SCORE_BINS = 20

# Only the most frequent `lang` values are calibrated. The rest are assumed invalid and get the default threshold.
_MAX_LANGUAGES = 1000

# A threshold replaces the default only if it avoids more than this many errors; smaller gains are treated as noise.
_ERRORS_BY_CHANCE = 2


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCnn
    thresholds: Mapping[str, float]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 40_000_000,
    settings: CnnSettings = CnnSettings(),
) -> ToxicityModel:
    """Train a model on the rows of `docs` (doc_id, text, lang) labelled 0 or 1 in `labels` (doc_id, toxic).

    Training uses at most `max_rows` untruncated texts and `max_bytes` in total, with each class capped at half of each
    limit. Calibration uses the full holdout set. Texts are deduplicated and count as toxic if any duplicate is
    labelled toxic. Null labels are ignored. Unless both classes are present, every text gets the same score.
    """
    targets = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    sanitized = docs.select("doc_id", sanitize_text(), col("lang").cast("string"))
    labelled = join_to_texts(sanitized, targets, "doc_id", "inner")
    deduplicated = labelled.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.min("lang").alias("lang")
    )
    texts = materialize(
        deduplicated.withColumns(
            {"draw": xxhash64("text"), "bytes": octet_length("text")}
        )
    )
    is_holdout = pmod("draw", lit(_CALIBRATION_FOLDS)) == 0

    network = TextCnn(settings)
    examples = []
    sampled_labels = []
    sample = _bounded_sample(texts.filter(~is_holdout), max_rows, max_bytes)
    for batch in batched(sample.toLocalIterator(), _ROW_BATCH_SIZE):
        examples += network.encode(pa.array([row.text for row in batch]))
        sampled_labels += [row.toxic for row in batch]
    network.fit(examples, np.array(sampled_labels, np.int64))
    return ToxicityModel(network, _calibrate(texts.filter(is_holdout), network))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, `score` (0 to 1), `threshold` and `flagged` for each row of `docs` (doc_id, text, lang).

    Null and empty texts are scored too, and long texts are not truncated. Scores at or above the threshold are flagged,
    and null or unknown languages use the default threshold. Rows are scored independently without a shuffle, so null
    and duplicate ids pass through. Extra columns are ignored, and empty input produces empty output.
    """
    score = _score(docs.sparkSession, model.network)
    scored = docs.select(
        "doc_id", score.alias("score"), _threshold(model).alias("threshold")
    )
    return scored.withColumn("flagged", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that `score_toxicity` would flag, preserving all columns."""
    return docs.filter(_score(docs.sparkSession, model.network) < _threshold(model))


def _score(spark: SparkSession, network: TextCnn) -> Column:
    ship_library(spark)
    broadcast_network = spark.sparkContext.broadcast(network)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(broadcast_network.value.score(texts[row_slice]))
                for row_slice in text_slices(texts)
            )

    return toxicity(sanitize_text())


def _threshold(model: ToxicityModel) -> Column:
    overrides = (
        when(col("lang").cast("string") == lang, value)
        for lang, value in model.thresholds.items()
    )
    return coalesce(*overrides, lit(DEFAULT_THRESHOLD))


def _bounded_sample(texts: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample each class in hash order, up to half of `max_rows` and half of `max_bytes`."""
    candidates = texts.filter(col("bytes") <= max_bytes // 2)
    in_sample = lit(False)
    for label in (0, 1):
        in_class = col("toxic") == label
        top_rows = (
            candidates.filter(in_class)
            .select("draw", "bytes")
            .orderBy("draw")
            .take(max_rows // 2)
        )
        if n_selected := np.searchsorted(
            np.cumsum([row.bytes for row in top_rows]), max_bytes // 2, side="right"
        ):
            in_sample |= in_class & (col("draw") <= top_rows[n_selected - 1].draw)
    return candidates.filter(in_sample).orderBy("draw").select("text", "toxic")


def _calibrate(texts: DataFrame, network: TextCnn) -> dict[str, float]:
    """Compute each language's threshold from a histogram of its scores by label."""
    score_bin = least(
        floor(_score(texts.sparkSession, network) * _SCORE_BINS), lit(_SCORE_BINS - 1)
    )
    binned = texts.filter("lang IS NOT NULL").select(
        "lang", "toxic", score_bin.alias("bin")
    )
    counts = binned.groupBy("lang", "toxic", "bin").count()
    by_language = aggregate(
        counts,
        ["lang"],
        {"n": "sum(count)", "cells": "collect_list(struct(toxic, bin, count))"},
    )
    thresholds = {}
    for lang, _, cells in by_language.orderBy(desc("n"), "lang").take(_MAX_LANGUAGES):
        histogram = np.zeros((2, _SCORE_BINS))
        for label, bin_index, count in cells:
            histogram[label, bin_index] = count
        thresholds[lang] = best_threshold(*histogram)
    return thresholds


def best_threshold(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> float:
    """Return the score bin edge with the fewest misclassifications, breaking ties by distance to the default.

    Edges other than the default are penalized by `_ERRORS_BY_CHANCE`.
    """
    edges = np.arange(1, len(clean_counts)) / len(clean_counts)
    errors = (
        np.cumsum(toxic_counts)[:-1] + clean_counts.sum() - np.cumsum(clean_counts)[:-1]
    )
    distance = np.abs(edges - DEFAULT_THRESHOLD)
    return float(
        edges[np.lexsort((distance, errors + _ERRORS_BY_CHANCE * (distance > 0)))[0]]
    )
