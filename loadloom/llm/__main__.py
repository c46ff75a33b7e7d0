"""Apply one corpus operator to the tables of a data folder, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadloom.llm import queries
from loadloom.session import build_session

QUERIES = (
    queries.html_extraction,
    queries.language_id,
    queries.toxicity_scores,
    queries.line_dedup,
    queries.exact_dedup,
    queries.jaccard_join,
    queries.embedding_dedup,
    queries.sentence_pieces,
    queries.token_totals,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="loadloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
