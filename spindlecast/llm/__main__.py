"""Run one corpus operator on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spindlecast.llm import queries
from spindlecast.sources.tables import write_table

COMMANDS = {
    "filter-urls": queries.url_verdicts,
    "extract-text": queries.main_texts,
    "identify-languages": queries.page_languages,
    "judge-quality": queries.quality_verdicts,
    "score-toxicity": queries.toxicity_scores,
    "score-likeness": queries.target_likeness,
    "group-documents": queries.simhash_duplicates,
    "group-embeddings": queries.embedding_duplicates,
    "digest-tokens": queries.token_digests,
    "plan-packing": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m spindlecast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents, labels, pages or embeddings",
        )
        subparser.add_argument("--out", required=True, help="table to write or replace")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spindlecast {args.command}").getOrCreate()
    output_df = write_table(COMMANDS[args.command](spark, args.data), args.out)
    print(f"{args.out}: {output_df.count()} rows")


if __name__ == "__main__":
    main()
