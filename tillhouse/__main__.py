"""Command-line interface. See ``python -m tillhouse --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.facts import FEEDS
from tillhouse.jobs.live import update_live_tables
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans import catalog
from tillhouse.session import build_session
from tillhouse.sources.tables import MONTH
from tillhouse.streaming.bronze import MAX_FILES

_MONTHLY_FEEDS = {feed.name: feed for feed in FEEDS if feed.silver_month}


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lakehouse = Lakehouse(
        spark,
        options.root,
        options.max_files,
        options.max_bytes,
        archive_loaded=options.archive_loaded,
    )
    lakehouse.run()
    if options.masters:
        lakehouse.load_dimensions(options.masters)
    if options.live:
        update_live_tables(lakehouse)
    if options.compact:
        lakehouse.compact()
    return lakehouse.control_counts()


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    gold_table = Lakehouse(
        spark, options.root, options.max_files, options.max_bytes
    ).backfill(_MONTHLY_FEEDS[options.feed])
    return gold_table.read(with_month=True).groupBy(MONTH).count().orderBy(MONTH)


def _list_expired(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = Lakehouse(spark, options.root).superseded_folders(
        timedelta(days=options.grace_days)
    )
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    Lakehouse(spark, options.root).register_views()
    return spark.sql(options.statement)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return catalog()[options.name](spark, options.folder)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of a preview",
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    load_parser.add_argument("root", help="storage root that holds landing/<feed>/")
    load_parser.add_argument(
        "--max-files", type=int, default=MAX_FILES, help="landed files per bronze batch"
    )
    load_parser.add_argument(
        "--max-bytes",
        type=int,
        help="input bytes per silver or gold batch; by default all",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="An incremental sales lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    run_parser = subparsers.add_parser(
        "run", parents=[load_parser], help="load all new landed files through to gold"
    )
    run_parser.add_argument(
        "--masters",
        help="archive folder with the raw master data, to load the dimensions too",
    )
    run_parser.add_argument(
        "--live", action="store_true", help="also update the live totals and alerts"
    )
    run_parser.add_argument(
        "--compact",
        action="store_true",
        help="afterwards gather months that have many small folders",
    )
    run_parser.add_argument(
        "--archive-loaded",
        action="store_true",
        help="move loaded files from landing/ to loaded/",
    )
    run_parser.set_defaults(action=_run_pipeline)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[load_parser], help="load a feed's history month by month"
    )
    backfill_parser.add_argument("feed", choices=_MONTHLY_FEEDS)
    backfill_parser.set_defaults(action=_run_backfill)

    expired_parser = subparsers.add_parser(
        "expired",
        parents=[common_parser],
        help="list the folders that no table needs any more",
    )
    expired_parser.add_argument("root", help="storage root")
    expired_parser.add_argument(
        "--grace-days",
        type=float,
        default=7,
        help="how long a reader may still use an old version",
    )
    expired_parser.set_defaults(action=_list_expired)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="run SQL on the stored tables, named <layer>_<table>",
    )
    sql_parser.add_argument("root", help="storage root")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a named query"
    )
    query_parser.add_argument("name", choices=catalog(), metavar="name")
    query_parser.add_argument(
        "folder",
        help="an archive of Parquet exports or, for a report on gold, a storage root",
    )
    query_parser.set_defaults(action=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog().items():
            print(f"{name:<34}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    result_df = options.action(spark, options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
