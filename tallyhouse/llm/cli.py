"""Apply a corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import escape_glob
from tallyhouse.llm import queries
from tallyhouse.session import build_session

QUERIES = (
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.source_mixture,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.token_counts,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. If the output directory already exists, fail without modifying it."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)

    def resolve_option(option: inspect.Parameter) -> object:
        value = getattr(args, option.name)
        return (
            spark.read.parquet(escape_glob(value))
            if option.annotation is DataFrame
            else value
        )

    args.query(
        spark, args.folder, *map(resolve_option, _get_query_options(args.query))
    ).write.parquet(args.output)


def _get_query_options(query: Callable) -> list[inspect.Parameter]:
    """Return the query's parameters after the Spark session and the input directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        docstring = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="the tables, each as <table>.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        for option in _get_query_options(query):
            flag = f"--{option.name.replace('_', '-')}"
            if option.annotation is DataFrame:
                subparser.add_argument(
                    flag, required=True, help="path of a Parquet table"
                )
            else:
                arg_type = str if option.default is None else type(option.default)
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=option.default,
                    help="default: %(default)s",
                )
    return parser
