"""Command-line interface. Run ``python -m stakewatch`` or ``spark-submit __main__.py``."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from stakewatch.jobs.store import Store
from stakewatch.plans.catalog import all_queries
from stakewatch.schemas import TRANSACTIONS
from stakewatch.session import session_builder
from stakewatch.sources.inputs import read_feed
from stakewatch.sources.jdbc import Database, DatabaseUnavailable, append_missing
from stakewatch.sources.snapshot import snapshot_database

# Read credentials from environment variables so that other users on the host can't see them.
_CREDENTIAL_ENV_VARS = {
    "user": "STAKEWATCH_DB_USER",
    "password": "STAKEWATCH_DB_PASSWORD",
}


def _get_spark() -> SparkSession:
    return session_builder().getOrCreate()


def _build_database(arguments: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(arguments.url, credentials)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(f"expected NAME=JSON, got {text!r}") from None


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = all_queries().get(arguments.query)
    if query is None:
        raise ValueError(
            f"There is no query {arguments.query!r}; the list command names them all."
        )
    parameters = dict(arguments.set)
    if arguments.output:
        parameters["output_dir"] = arguments.output
    if unknown := parameters.keys() - list(inspect.signature(query).parameters)[2:]:
        raise ValueError(f"{arguments.query} takes no {', '.join(sorted(unknown))}.")
    result_df = query(_get_spark(), arguments.data, **parameters)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def _snapshot(arguments: argparse.Namespace) -> None:
    database = _build_database(arguments)
    snapshot_database(
        _get_spark(), database, arguments.output, readers=arguments.connections
    )


def _append(arguments: argparse.Namespace) -> None:
    feed_df = read_feed(_get_spark(), arguments.data).select(TRANSACTIONS.names)
    database = _build_database(arguments)
    appended_count = append_missing(
        feed_df, database, "transactions", writers=arguments.connections
    )
    print(f"Appended {appended_count} transactions.")


def _compact(arguments: argparse.Namespace) -> None:
    store = Store(_get_spark(), arguments.store)
    for table in (store.transactions, store.accounts):
        table.compact()
        for folder in table.superseded():
            print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stakewatch", description="Fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list_queries, "name the queries and jobs")
    run_parser = add_command("run", _run_query, "run one query or job")
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--output", help="folder in which a job keeps its tables and checkpoints"
    )
    run_parser.add_argument(
        "--save", help="new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--show", type=int, default=100, help="rows to print, without --save"
    )
    run_parser.add_argument(
        "--set", type=_parse_parameter, action="append", default=[], metavar="NAME=JSON"
    )
    snapshot_parser = add_command(
        "snapshot-database", _snapshot, "copy the database's tables into a store"
    )
    snapshot_parser.add_argument("--output", required=True, help="folder of the store")
    append_parser = add_command(
        "append-database", _append, "add the feed's new rows to the database"
    )
    for data_parser in (run_parser, append_parser):
        data_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
    for jdbc_parser in (snapshot_parser, append_parser):
        jdbc_parser.add_argument("--url", required=True, help="JDBC URL")
        jdbc_parser.add_argument("--connections", type=int, default=8)
    compact_parser = add_command(
        "compact", _compact, "compact a store and list its unneeded folders"
    )
    compact_parser.add_argument("store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stakewatch").setLevel(logging.INFO)
    try:
        arguments.handler(arguments)
    except (ValueError, AnalysisException, DatabaseUnavailable) as error:
        parser.exit(1, f"stakewatch: {error}\n")
