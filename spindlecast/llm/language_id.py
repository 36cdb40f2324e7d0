"""Identify the language of web pages by Bayesian fusion of text, markup and URL signals.

A page's posterior is the product of three factors: the likelihood of its text, the likelihood of the language declared
in its markup, and a prior based on its URL. The prior is smoothed hierarchically: corpus, top-level domain (suffix),
domain, then host. The text likelihood dominates for long texts, while short texts rely more on the other signals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from spindlecast.llm.html_text import main_text
from spindlecast.llm.markup import StrippedPage
from spindlecast.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    slice_batches,
    sanitize_text,
)
from spindlecast.llm.urls import extract_host
from spindlecast.llm.words import IdLists, lengths_to_offsets
from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize

UNDETERMINED = "und"

# Country-code top-level domains, keyed by the language they suggest.
SUFFIX_HINTS = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
_MAX_LANGUAGES = 256
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

# SQL for the grouping key at each level of the hierarchy, broadest first. Suffix and domain exclude the port.
_HOST_LEVELS = {
    "suffix": "substring_index(split_part(host, ':', 1), '.', -1)",
    "domain": "substring_index(split_part(host, ':', 1), '.', -2)",
    "host": "host",
}


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams, with a log probability per language and hash bucket."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a row of log likelihoods per text, divided by three because each byte appears in three trigrams."""
        trigrams = _hash_trigrams(texts)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(trigrams.offsets))
        return (
            np.column_stack(
                [
                    np.bincount(text_ids, log_probs[trigrams.ids], len(texts))
                    for log_probs in self.log_probabilities
                ]
            )
            / 3
        )


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on the labelled rows of `docs` (text, lang). Up to 256 languages are supported.

    If no labelled document contains letters, the model's only language is `UNDETERMINED`.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                hashes = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ).ids
                totals[lang] = totals.get(lang, 0) + np.bincount(
                    hashes, minlength=1 << _BUCKET_BITS
                )
                _check_language_count(totals)
        for lang, counts in totals.items():
            buckets = np.flatnonzero(counts)
            yield {
                "lang": [lang] * len(buckets),
                "bucket": buckets,
                "n": counts[buckets],
            }

    labelled = docs.select(
        sanitize_text(), _primary_tag(col("lang")).alias("lang")
    ).filter("lang <> ''")
    partial_counts = map_partitions(
        labelled, count_trigrams, "lang string, bucket long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    _check_language_count(languages)
    table = counts.toArrow()
    smoothed = np.full((len(languages), 1 << _BUCKET_BITS), 0.5)
    lang_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    smoothed[lang_indices, table["bucket"].to_numpy()] += table["n"].to_numpy()
    return TextModel(
        languages,
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Return page_id, host, lang, confidence, text_lang and declared_lang for each row of `pages` (page_id, url, html).

    `confidence` is the posterior probability of `lang`, and `text_lang` is the prediction from the text alone. At each
    level of the hierarchy, the parent level has a weight of `smoothing` pages, as does a country-code hint. The
    reliability of declared languages is estimated from all pages. A page's own text is excluded from its prior.

    A page with no html or no letters has a null `text_lang` and is classified from the other signals. Null urls are
    grouped under the empty host, and declared languages unknown to the model are ignored. Ties are broken
    alphabetically. Long pages are not truncated, null and duplicate ids pass through, other columns are ignored, and
    empty input returns an empty result.
    """
    languages = model.languages
    features = materialize(
        _read_pages(pages, model).withColumn(
            "by_text", _normalized(col("log_likelihoods"))
        )
    )
    features = features.withColumn(
        "votes", transform("by_text", lambda prob: prob * col("has_text").cast("int"))
    )
    global_prior, confusion_matrix = _corpus_statistics(features, languages, smoothing)

    df = lookup_join(
        features,
        _votes_by_level(features, len(languages)),
        ["host"],
        spread_by="page_id",
    )
    prior = lit(global_prior.tolist())
    for level in _HOST_LEVELS:
        other_votes = zip_with(
            f"{level}_votes",
            "votes",
            lambda total, own: greatest(total - own, lit(0.0)),
        )
        weights = zip_with(
            other_votes, prior, lambda votes, prob: votes + smoothing * prob
        )
        if level == "suffix":
            hints = array(
                *(
                    expr(_HOST_LEVELS[level]).isin(*SUFFIX_HINTS.get(lang, ()))
                    for lang in languages
                )
            )
            weights = zip_with(
                weights,
                hints,
                lambda weight, has_hint: weight + smoothing * has_hint.cast("int"),
            )
        df = df.withColumn("weights", weights).withColumn(
            "prior", _normalize_weights(col("weights"))
        )
        prior = col("prior")

    declared_cases = (
        when(col("declared_lang") == lang, lit(row))
        for lang, row in zip(languages, confusion_matrix)
    )
    log_prior = zip_with(
        prior,
        coalesce(*declared_cases, lit([1.0] * len(languages))),
        lambda a, b: log(a * b),
    )
    df = df.withColumn(
        "joint", zip_with(log_prior, "log_likelihoods", lambda a, b: a + b)
    )
    return df.select(
        "page_id",
        "host",
        _most_likely_language("joint", languages).alias("lang"),
        array_max(_normalized(col("joint"))).alias("confidence"),
        when(
            col("has_text"), _most_likely_language("log_likelihoods", languages)
        ).alias("text_lang"),
        "declared_lang",
    )


def _read_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        stripped = [StrippedPage(html) for html in batch["html"].to_pylist()]
        likelihoods = broadcast_model.value.log_likelihoods(
            pa.array([main_text(page.lines) for page in stripped], pa.string())
        )
        return {
            "page_id": batch["page_id"],
            "host": batch["host"],
            "declared_lang": [page.declared_language for page in stripped],
            "has_text": likelihoods.any(axis=1),
            "log_likelihoods": likelihoods.tolist(),
        }

    input_df = pages.select(
        col("page_id").cast("long"),
        extract_host(col("url")).alias("host"),
        sanitize_text("html"),
    )
    schema = "page_id long, host string, declared_lang string, has_text boolean, log_likelihoods array<double>"
    features = map_texts(input_df, extract_features, schema, text="html")
    return features.withColumn(
        "declared_lang", nullif(_primary_tag(col("declared_lang")), lit(""))
    )


def _corpus_statistics(
    features: DataFrame, languages: Sequence[str], smoothing: float
) -> tuple[np.ndarray, list]:
    """Return the corpus-wide language distribution and the confusion matrix P(declared language | true language)."""
    declared_index = coalesce(
        array_position(lit(list(languages)), col("declared_lang")), lit(0)
    ).alias("declared")
    votes = np.zeros((len(languages) + 1, len(languages)))
    for row in (
        features.groupBy(declared_index)
        .agg(_sum_vectors("votes", len(languages)).alias("votes"))
        .collect()
    ):
        votes[row.declared] = row.votes
    lang_counts = votes.sum(axis=0) + 1
    confusion_counts = (
        votes[1:] + smoothing * np.eye(len(languages)) + 1 / len(languages)
    )
    return (
        lang_counts / lang_counts.sum(),
        (confusion_counts / confusion_counts.sum(axis=0)).tolist(),
    )


def _votes_by_level(features: DataFrame, n_languages: int) -> DataFrame:
    """Return one row per host with language votes summed at the host, domain and suffix levels."""
    by_host = features.groupBy("host").agg(
        _sum_vectors("votes", n_languages).alias("host_votes")
    )
    hosts = result = materialize(
        by_host.withColumns({level: expr(key) for level, key in _HOST_LEVELS.items()})
    )
    for level in ("domain", "suffix"):
        totals = materialize(
            hosts.groupBy(level).agg(
                _sum_vectors("host_votes", n_languages).alias(f"{level}_votes")
            )
        )
        result = materialize(
            lookup_join(result, totals, [level], spread_by="host").drop(level)
        )
    return result


def _hash_trigrams(texts: pa.Array) -> IdLists:
    """Hash the trigram centred on each letter byte of the lowercased texts, treating ASCII non-letters as spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    text_bytes = _LETTER_OR_SPACE[
        np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    ].astype(np.uint32)
    starts = np.flatnonzero(text_bytes[1:-1] != _SPACE)
    trigrams = (text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:])[starts]
    # Fibonacci hashing: the multiplier is 2 ** 32 divided by the golden ratio.
    return IdLists(
        trigrams * np.uint32(2_654_435_769) >> (32 - _BUCKET_BITS),
        np.searchsorted(starts, offsets),
    )


def _check_language_count(languages: Sequence[str] | dict) -> None:
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {_MAX_LANGUAGES} languages")


def _primary_tag(language: Column) -> Column:
    """Extract the lowercase primary language subtag, e.g. `de` from `de`, `DE` or `de-AT`."""
    return lower(regexp_extract(language.cast("string"), "[A-Za-z]+", 0))


def _sum_vectors(vector_col: str, length: int) -> Column:
    return array(*(F.sum(col(vector_col)[i]) for i in range(length)))


def _normalize_weights(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(weights, lambda w: w / total),
    )


def _normalized(log_scores: Column) -> Column:
    return _normalize_weights(
        transform(log_scores, lambda value: exp(value - array_max(log_scores)))
    )


def _most_likely_language(scores_col: str, languages: Sequence[str]) -> Column:
    return element_at(
        lit(list(languages)),
        array_position(scores_col, array_max(scores_col)).cast("int"),
    )
