"""Command-line entry point: ``python -m tillhouse.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if inspect.getfullargspec(query).args == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in queries_by_name.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "folder",
            help="folder with documents, labels, pages and embeddings as NAME.parquet",
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.add_argument(
            "--master", help="Spark master; by default the one that spark-submit names"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    args = parser.parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    queries_by_name[args.name](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
