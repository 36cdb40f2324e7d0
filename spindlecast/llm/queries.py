"""Predefined queries that take a SparkSession and a folder with the documents, labels, pages and embeddings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from spindlecast.llm import (
    bpe,
    embedding_dedup,
    html_text,
    language_id,
    lm_scoring,
    packing,
    quality,
    simhash,
    toxicity,
    url_filter,
)
from spindlecast.llm.joins import join_to_texts
from spindlecast.llm.tasks import tune_for_texts
from spindlecast.llm.url_filter import ALLOW, BLOCK, UrlRule
from spindlecast.sources import files

# URL allow/block rules for the crawl.
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Hostname keywords that seed distrust propagation: adult content, advertising, gambling and spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Hold out 20% of the documents for evaluation. Their labels are excluded from classifier training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from `folder` and tune the session for text workloads, which affects all later queries."""
    tune_for_texts(spark)
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return embedding_dedup.embedding_groups(
        read_table(spark, folder, "embeddings"), min_cosine=0.9
    )


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference between the labeled high-quality set and the general corpus."""
    target_ids = (
        read_table(spark, folder, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS in_target")
        .distinct()
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lm_scoring.cross_entropy_difference(
        join_to_texts(docs, target_ids, "doc_id", "left")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's propagated trust and distrust scores."""
    return url_filter.filter_urls(
        read_table(spark, folder, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 3-word shingles differ by at most 2 bits."""
    return simhash.simhash_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page using a text model fitted on all documents."""
    model = language_id.fit_text_model(read_table(spark, folder, "documents"))
    return language_id.identify_languages(read_table(spark, folder, "pages"), model)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept based on the weighted rule votes."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. `predicted` uses a 0.5 threshold; `flagged` uses a per-language threshold."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    predicted = f"int(score >= {toxicity.DEFAULT_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", predicted, "threshold", "flagged"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and decoded text for comparison."""
    encoded = bpe.encode_documents(
        read_table(spark, folder, "documents"), bpe.BytePairCodec(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's sequence and offset."""
    return packing_manifest(read_table(spark, folder, "documents"))


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels in `folder`, excluding the held-out set."""
    labels = read_table(spark, folder, "labels").filter(f"NOT ({HELD_OUT})")
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, replacing its token ids with a checksum to avoid shuffling them."""
    return packing.pack_documents(
        docs, bpe.BytePairCodec(), content=crc32("ids").alias("ids_crc32")
    )
