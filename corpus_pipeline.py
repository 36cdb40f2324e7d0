"""Build packed training sequences from raw documents: quality filtering, toxicity filtering, deduplication, packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spindlecast.llm import bpe, packing, quality, queries, simhash, toxicity
from spindlecast.sources import files
from spindlecast.sources.scratch import materialize
from spindlecast.sources.tables import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules. Rule accuracies are estimated from `docs`."""
    return quality.drop_low_quality(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The classifier trains on all labelled documents in `sf_dir`, even those already dropped."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences. Return each chunk's position, token ids and checksum."""
    chunks_df = packing.pack_documents(docs, bpe.BytePairCodec())
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def pack_with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assemble the output of `pack` into padded sequences of token ids."""
    return packing.assemble_sequences(pack(spark, docs, sf_dir))


def write_training_data(
    spark: SparkSession, folder: str, location: str, resume: bool = False
) -> dict[str, int]:
    """Write each filter's output and the final `sequences` as tables under `location`. Return row counts by stage.

    With `resume`, reuse the tables of an interrupted run on the same input, up to the first incomplete stage.
    """
    docs = queries.read_table(spark, folder, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage in [*STAGES[:-1], ("sequences", pack_with_ids)]:
        table_path = files.join(location, name)
        resume = resume and files.exists(spark, files.join(table_path, "_SUCCESS"))
        docs = (
            spark.read.parquet(table_path)
            if resume
            else write_table(stage(spark, docs, folder), table_path)
        )
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter and deduplicate documents, and pack them for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="folder for each stage's table and the sequences"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run completed",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("spindlecast corpus pipeline").getOrCreate()
    for name, n_rows in write_training_data(
        spark, args.data, args.out, args.resume
    ).items():
        print(f"{name}: {n_rows} rows")


if __name__ == "__main__":
    main()
