"""Score document quality with weak supervision, using only Spark SQL functions.

Each rule votes good, votes bad or abstains. Expectation-maximization estimates each rule's accuracy from agreement
between rules, without labels, and the weighted votes are combined into a probability of good quality.
Unlike a filter that requires every rule to pass, this lets other rules outvote a single unreliable one.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spindlecast.llm.joins import join_to_texts
from spindlecast.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A labeling rule with SQL predicates over signals: vote bad if `bad_if`, else good if `good_if`, else abstain."""

    name: str
    bad_if: str
    good_if: str = "false"


# The first three rules also cast positive votes, which the model needs to tell false rejections from correct ones.
RULES = (
    Rule(
        "malformed_words",
        "n_odd_words > 0.3 * n_words",
        good_if="n_odd_words + n_stutters < 0.15 * n_words",
    ),
    Rule(
        "small_vocabulary",
        "n_distinct_words < least(pow(n_words, 0.8), 8 * sqrt(n_words))",
        good_if="n_distinct_words > pow(n_words, 0.85) AND n_non_letters < 0.08 * word_chars",
    ),
    Rule(
        "unfinished_lines",
        "n_finished_lines < 0.3 * n_lines",
        good_if="n_finished_lines > 0.9 * n_lines AND n_symbols + n_mark_runs + n_stutters < 0.1 * n_words",
    ),
    Rule("many_symbols", "n_symbols > 0.1 * n_words"),
    Rule("few_letters", "n_non_letters > 0.22 * word_chars"),
    Rule("stray_marks", "n_mark_words > 0.2 * n_words"),
    Rule("punctuation_runs", "n_mark_runs > 0.15 * n_words"),
    Rule("shouting", "n_capitals > 0.3 * word_chars"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
    Rule(
        "few_word_pairs",
        "n_distinct_pairs < least(0.6 * (n_words - 1), 30 * sqrt(n_words))",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", "n_repeat_words > 0.2 * n_words"),
)

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
_PASSAGE_WORDS = 8

# An alphanumeric word, optionally hyphenated and surrounded by normal sentence punctuation.
_PLAIN_WORD_PATTERN = r"""\p{P}?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’-]*+[\p{Pe}\p{Pf}"]?[.,;:!?]?[\p{Pe}\p{Pf}"]?"""
_SPACE_AND_ODD_WORD = rf"\s(?![a-z]++ )(?!{_PLAIN_WORD_PATTERN}(?!\S))(\S++)"
_REVERSED_SENTENCE_END = r"""^\s*+[\p{Pe}\p{Pf}"']?[.!?…。]"""

# Prior accuracy of each rule and its weight as a pseudo-count of votes. Estimates are capped below 1.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.8, 10
_MAX_ACCURACY = 0.99


@dataclass(frozen=True)
class LabelModel:
    """Labeling rules and their estimated accuracies.

    The class prior is uniform, so a document is not penalized for being in a mostly low-quality corpus.
    """

    rules: Sequence[Rule]
    accuracies: Sequence[float]

    def posterior(self) -> Column:
        """Return the probability of good quality given the `votes` column."""
        weighted_votes = (
            col("votes")[i] * _log_odds(accuracy)
            for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(0.0))))


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Score `docs` (doc_id, text), returning doc_id, the base signals, base_failed, kept, quality and objections.

    Documents with fewer than 20 words, or over 30% of their words in repeated passages, are marked `base_failed` and
    always rejected. Others are kept if the posterior `quality` is at least `min_quality`. `objections` lists the rules
    that voted against the document.

    Null and empty texts have zero words, and long texts are not truncated. Tied votes give a quality of 0.5. Scoring is
    per row, so null and duplicate ids are preserved. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    signals = materialize(docs.select("doc_id", text_signals(col("text"))))
    failed_rules = array(
        *(when(col("votes")[i] < 0, rule.name) for i, rule in enumerate(rules))
    )
    return _with_verdict(signals, fit_label_model(signals, rules), min_quality).select(
        "doc_id",
        *BASE_SIGNALS,
        "base_failed",
        "kept",
        "quality",
        array_compact(failed_rules).alias("objections"),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that pass `judge_quality`, preserving all columns.

    Identical texts get the same result, so the join key is a 128-bit hash of the text and rows need no unique id.
    """
    digest = struct(
        *(xxhash64(lit(seed), "text").alias(f"half_{seed}") for seed in (1, 2))
    )
    scored = judge_quality(
        docs.select(digest.alias("doc_id"), "text"), rules, min_quality
    )
    rejected = (
        scored.filter("NOT kept").select(col("doc_id").alias("digest")).distinct()
    )
    keyed_docs = docs.select(digest.alias("digest"), struct("*").alias("doc"))
    return join_to_texts(
        keyed_docs, rejected, "digest", "left_anti", spread_by="doc.doc_id"
    ).select("doc.*")


def fit_label_model(
    signals: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_steps: int = 50,
    tolerance: float = 1e-3,
) -> LabelModel:
    """Fit rule accuracies by expectation-maximization, after aggregating documents into counts per vote pattern."""
    pattern_counts = materialize(
        signals.groupBy(_votes(rules).alias("votes")).count().repartition(1)
    )
    votes = pattern_counts.select("*", posexplode("votes").alias("rule", "vote"))
    model = LabelModel(rules, [_ASSUMED_ACCURACY] * len(rules))
    for _ in range(max_steps):
        votes_by_rule = votes.withColumn("good", model.posterior()).groupBy("rule")
        totals = votes_by_rule.agg(
            expr(
                "sum(count * abs(vote) * if(vote > 0, good, 1 - good)) AS right_votes"
            ),
            expr("sum(count * abs(vote)) AS all_votes"),
        ).collect()
        if not totals:
            break
        accuracies = [
            _estimate_accuracy(row.right_votes, row.all_votes) for row in sorted(totals)
        ]
        delta = math.dist(accuracies, model.accuracies)
        model = LabelModel(rules, accuracies)
        if delta < tolerance:
            break
    return model


def text_signals(text: Column) -> Column:
    """Compute the counts used by the rules, one column per signal. Words are delimited by ASCII whitespace."""
    safe_text = coalesce(text.cast("string"), lit(""))

    def build_signals_struct(parts: Column, bigram_hashes: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        malformed_words = concat_ws(" ", parts["odd_words"])
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _n_matches(safe_text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - _n_distinct(lines),
            "n_repeat_words": _count_repeated_passage_words(words, bigram_hashes),
            "n_lines": size(lines),
            "n_finished_lines": size(
                F.filter(
                    lines, lambda line: reverse(line).rlike(_REVERSED_SENTENCE_END)
                )
            ),
            "n_non_letters": _n_matches(safe_text, r"[^\p{L}\s\p{M}]"),
            "n_capitals": _n_matches(safe_text, r"\p{Lu}"),
            "n_odd_words": size(parts["odd_words"]),
            "n_mark_words": _n_matches(malformed_words, r"(?<!\S)[\p{P}\p{S}]++(?!\S)"),
            "n_mark_runs": _n_matches(malformed_words, r"\p{Punct}{2,}"),
            "n_stutters": size(
                array_remove(_zip_with_offset(words, 1, operator.eq), False)
            ),
            "n_distinct_words": _n_distinct(words),
            "n_distinct_pairs": _n_distinct(bigram_hashes),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    def compute_signals(parts: Column) -> Column:
        return _let(
            _zip_with_offset(parts["words"], 1, xxhash64),
            lambda hashes: build_signals_struct(parts, hashes),
        )

    text_parts = struct(
        regexp_extract_all(safe_text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(safe_text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        regexp_extract_all(
            concat(lit(" "), safe_text), lit(_SPACE_AND_ODD_WORD), 1
        ).alias("odd_words"),
    )
    return inline(array(_let(text_parts, compute_signals)))


def _count_repeated_passage_words(words: Column, bigram_hashes: Column) -> Column:
    """Count the words covered by duplicate 8-grams. Hashes are only a prefilter; matches are confirmed on the text."""

    def build_ngram(ngram_hash: Column, i: Column) -> Column:
        ngram_text = concat_ws(" ", F.slice(words, i + 1, _PASSAGE_WORDS))
        return struct(
            ngram_hash.alias("hash"), ngram_text.alias("wording"), i.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["wording"].isin(
                get(sorted_ngrams, i - 1)["wording"],
                get(sorted_ngrams, i + 1)["wording"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_PASSAGE_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda total, n: total + n)

    def count_repeated_words(hashes: Column) -> Column:
        starts = _let(sort_array(transform(hashes, build_ngram)), find_duplicate_starts)
        return when(_n_distinct(hashes) == size(hashes), 0).otherwise(
            _let(starts, count_covered_words)
        )

    # Combine bigram hashes into 4-gram hashes, then 4-gram hashes into 8-gram hashes.
    ngram_hashes = _let(
        _zip_with_offset(bigram_hashes, 2, xxhash64),
        lambda hashes: _zip_with_offset(hashes, 4, xxhash64),
    )
    return _let(ngram_hashes, count_repeated_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _zip_with_offset(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each in-bounds pair (`items[i]`, `items[i + offset]`)."""
    n_pairs = greatest(size(items) - offset, lit(0))
    return zip_with(
        F.slice(items, 1, n_pairs),
        F.slice(items, offset + 1, n_pairs),
        lambda a, b: combine(a, b),
    )


def _n_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _n_distinct(items: Column) -> Column:
    return size(array_distinct(items))


def _votes(rules: Sequence[Rule]) -> Column:
    votes = (
        f"CASE WHEN {rule.bad_if} THEN -1 WHEN {rule.good_if} THEN 1 ELSE 0 END"
        for rule in rules
    )
    return array(*map(expr, votes))


def _with_verdict(
    signals: DataFrame, model: LabelModel, min_quality: float
) -> DataFrame:
    with_votes = signals.withColumns(
        {"votes": _votes(model.rules), "base_failed": expr(_BASE_FAILED)}
    )
    scored = with_votes.withColumn("quality", model.posterior())
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def _estimate_accuracy(correct_votes: float, total_votes: int) -> float:
    """Return smoothed accuracy, floored at 0.5 so a worse-than-chance rule is ignored rather than inverted."""
    estimate = (correct_votes + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / (
        total_votes + _ASSUMED_VOTES
    )
    return min(max(estimate, 0.5), _MAX_ACCURACY)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
