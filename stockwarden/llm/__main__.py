"""Command-line interface: `python -m stockwarden.llm <command> <tables> <output>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stockwarden.llm import queries
from stockwarden.session import build_session

COMMANDS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.shingle_duplicates,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.source_mixture,
    queries.word_piece_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run an operator on its full input table and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "stockwarden.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for query in COMMANDS:
        command = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        command.add_argument("tables", help="folder that holds the corpus tables")
        command.add_argument("output", help="new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
