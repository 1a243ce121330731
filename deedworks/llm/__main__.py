"""Run a text operator over a data folder: ``python -m deedworks.llm near_duplicates corpus --save groups``."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc, getmembers, isfunction

from pyspark.sql import SparkSession

from deedworks.llm import queries
from deedworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the ``queries``. Cluster and resource settings come from the Spark configuration."""
    parser = ArgumentParser(
        prog="deedworks.llm", description="Spark jobs that prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in getmembers(queries, isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name,
                help=getdoc(query).splitlines()[0].replace("``", "").replace("%", "%%"),
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "data",
                help="the folder with documents.parquet, or the table that the query names",
            )
            subparser.add_argument(
                "--save", metavar="FOLDER", help="write the whole result as Parquet"
            )
    args = parser.parse_args(argv)
    result = args.query(SparkSession.getActiveSession() or build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
