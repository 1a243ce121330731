"""Command-line interface. ``deedworks --help`` lists the commands and ``deedworks jobs`` lists the jobs."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc, signature
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from deedworks.catalog import JOB_GROUPS, JOBS, STREAMS
from deedworks.integrity.cascade import delete_from_store
from deedworks.integrity.reconcile import reconcile
from deedworks.plans.imports import import_exports
from deedworks.plans.load import Roles, load_deliveries, load_feed, table_counts
from deedworks.plans.maintain import CHANGE_RECORD, apply_delivery
from deedworks.plans.raw_export import load_raw_export
from deedworks.plans.summaries import batch_summaries
from deedworks.plans.update import update_store
from deedworks.schema import DEAL_FEED, REPORTING_DATE_COLUMNS, STATUS_UPDATES
from deedworks.session import build_session
from deedworks.settings import BUSINESS_DATE
from deedworks.sources.deal_files import (
    read_deal_files,
    read_unnumbered_files,
    stream_deal_files,
)
from deedworks.sources.store import Store
from deedworks.sources.tables import open_tables
from deedworks.streaming.inboxes import (
    ENDED,
    mark_inbox,
    merge_sources,
    merge_subfolders,
)
from deedworks.streaming.io import FILES_PER_BATCH, stream_table
from deedworks.streaming.monitor import batch_metrics, monitored, stream_failures

_DATE_PARAMETERS = ("as_of", "load_date", "today")


def _list_jobs() -> None:
    for title, group in (
        JOB_GROUPS | {"Streams, for `watch`": [job for job, _ in STREAMS.values()]}
    ).items():
        print(f"\n{title}")
        for job in group:
            print(
                f"  {job.__name__:<30}{getdoc(job).splitlines()[0].replace('``', '')}"
            )


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in signature(job).parameters


def _build_job_arguments(job: Callable, business_date: date, **kwargs: object) -> dict:
    """Return the ``kwargs`` that the job accepts, plus the business date under the job's date parameter name."""
    kwargs |= dict.fromkeys(_DATE_PARAMETERS, business_date)
    return {
        name: value for name, value in kwargs.items() if _accepts_parameter(job, name)
    }


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    job = JOBS[options.job]
    return job(
        spark,
        options.data,
        **_build_job_arguments(job, options.date, target=options.target),
    )


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.unnumbered:
        feed = read_unnumbered_files(spark, options.source, options.date)
    else:
        feed = read_deal_files(spark, options.source, keep_malformed=True)
    store = Store(spark, options.store)
    return table_counts(
        load_feed(
            store, feed, options.date, options.source, options.strict, options.roles
        )
    )


def _catch_up(spark: SparkSession, options: Namespace) -> DataFrame:
    ledger = load_deliveries(
        Store(spark, options.store), options.source, options.date, options.roles
    )
    return ledger.drop("table_rows").orderBy("version", ascending=False)


def _load_export(spark: SparkSession, options: Namespace) -> DataFrame:
    return load_raw_export(spark, options.file, options.store, options.date)


def _deliver(spark: SparkSession, options: Namespace) -> DataFrame:
    feed = read_deal_files(spark, options.source, keep_malformed=True)
    snapshot = apply_delivery(
        Store(spark, options.store), feed, options.number, options.date, options.roles
    )
    return snapshot[CHANGE_RECORD].filter(f"delivery = {options.number}")


def _merge(spark: SparkSession, options: Namespace) -> None:
    inboxes = dict(source.split("=", 1) for source in options.sources)
    merge_fn, sources = (
        (merge_subfolders, options.under) if options.under else (merge_sources, inboxes)
    )
    with monitored(Store(spark, options.store)) as store:
        merge_fn(
            sources, store, options.date, options.every, options.roles
        ).awaitTermination()


def _mark(spark: SparkSession, options: Namespace) -> None:
    mark_inbox(spark, options.inbox, options.through)


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    feed = read_deal_files(spark, options.source, keep_malformed=True)
    return reconcile(Store(spark, options.store).snapshot(), feed)


def _batches(spark: SparkSession, options: Namespace) -> DataFrame:
    return batch_summaries(Store(spark, options.store)).orderBy(
        "version", ascending=False
    )


def _costs(spark: SparkSession, options: Namespace) -> DataFrame:
    return batch_metrics(Store(spark, options.store)).orderBy(
        "version", ascending=False
    )


def _failures(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_failures(Store(spark, options.store)).orderBy(
        "store_version", ascending=False
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    job, sources = STREAMS[options.stream]
    streams = [
        (
            stream_deal_files(spark, f"{options.inbox}/{name}", FILES_PER_BATCH)
            if name == DEAL_FEED.name
            else stream_table(spark, f"{options.inbox}/{name}", name)
        )
        for name in sources
    ]
    tables = open_tables(spark, options.data) if options.data else None
    with monitored(Store(spark, options.store)) as store:
        arguments = _build_job_arguments(
            job, options.date, store=store, tables=tables, every=options.every
        )
        job(*streams, **arguments).awaitTermination()


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    change_log = spark.read.schema(STATUS_UPDATES.ddl).parquet(options.log)
    snapshot = update_store(Store(spark, options.store), change_log, options.date)
    return batch_summaries(snapshot.store).filter(f"version = {snapshot.version}")


def _import(spark: SparkSession, options: Namespace) -> None:
    import_exports(
        open_tables(spark, options.data), Store(spark, options.store), options.date
    )


def _delete(spark: SparkSession, options: Namespace) -> DataFrame:
    properties, clients = (
        path and spark.read.parquet(path)
        for path in (options.properties, options.clients)
    )
    return delete_from_store(Store(spark, options.store), properties, clients)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    Store(spark, options.store).snapshot().create_views()
    return spark.sql(options.sql)


def _compact(spark: SparkSession, options: Namespace) -> None:
    store = Store(spark, options.store)
    store.compact(REPORTING_DATE_COLUMNS)
    print(*store.unused_paths(), sep="\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="deedworks", description="Spark jobs for a property brokerage."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "jobs", help="list the jobs for `run` and the streams for `watch`"
    )

    def add_command(
        name: str, action: Callable, summary: str, *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--date",
            type=date.fromisoformat,
            default=BUSINESS_DATE,
            help="the business date",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as Parquet instead"
        )
        return subparser

    run = add_command("run", _run, "run one job on an export folder or a store")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data")
    run.add_argument("--target", help="where a job that writes tables puts them")
    load = add_command(
        "load", _load, "load a folder of deal files into a store", "source", "store"
    )
    load.add_argument(
        "--strict", action="store_true", help="enforce every declared constraint"
    )
    load.add_argument(
        "--unnumbered",
        action="store_true",
        help="the files have no row_seq and file_date",
    )
    catch_up = add_command(
        "catch-up",
        _catch_up,
        "load the delivery subfolders that the ledger lacks",
        "source",
        "store",
    )
    deliver = add_command(
        "deliver",
        _deliver,
        "insert, update and withdraw, and list the changes",
        "source",
        "store",
    )
    deliver.add_argument(
        "number", type=int, help="the delivery's number, higher than the last one's"
    )
    merge = add_command(
        "merge",
        _merge,
        "load the deal files of several inboxes in the order of row_seq",
        "store",
    )
    merge.add_argument("sources", nargs="*", metavar="NAME=INBOX")
    merge.add_argument(
        "--under",
        metavar="FOLDER",
        help="take each subfolder as an inbox, also those added later",
    )
    mark = add_command(
        "mark",
        _mark,
        "tell `merge` that a source has ended, or has no more rows up to a point",
        "inbox",
    )
    mark.add_argument("--through", type=int, default=ENDED, metavar="ROW_SEQ")
    for ingest_parser in (load, catch_up, deliver, merge):
        ingest_parser.add_argument(
            "--roles",
            choices=get_args(Roles),
            default="first",
            help="which roles clients are given",
        )
    add_command(
        "load-export",
        _load_export,
        "load one legacy CSV file and tell each record's fate",
        "file",
        "store",
    )
    add_command(
        "reconcile",
        _reconcile,
        "list where a store differs from its deal files' last word",
        "source",
        "store",
    )
    add_command(
        "import", _import, "fill an empty store from an export folder", "data", "store"
    )
    add_command(
        "update",
        _update,
        "apply the unseen updates of a change log in Parquet to a store",
        "log",
        "store",
    )
    delete = add_command(
        "delete",
        _delete,
        "delete what nothing refers to, with its features, media and roles",
        "store",
    )
    delete.add_argument(
        "--properties",
        metavar="PARQUET",
        help="a table with the property_id values to delete",
    )
    delete.add_argument(
        "--clients",
        metavar="PARQUET",
        help="a table with the client_id values to delete",
    )
    watch = add_command(
        "watch", _watch, "keep a store current as files arrive in <inbox>/<table>"
    )
    watch.add_argument("stream", choices=STREAMS, metavar="stream")
    watch.add_argument("inbox")
    watch.add_argument("store")
    watch.add_argument(
        "--data",
        help="the export folder, or store as of now, in which the stream looks things up",
    )
    for streaming_parser in (watch, merge):
        streaming_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running and look this often, e.g. '1 minute'",
        )
    add_command(
        "batches",
        _batches,
        "show the rows read, skipped and applied by each batch and change log",
        "store",
    )
    add_command(
        "costs",
        _costs,
        "show each batch's seconds and the size of its stream's state",
        "store",
    )
    add_command(
        "failures",
        _failures,
        "show the errors that have stopped a store's streams",
        "store",
    )
    add_command(
        "query", _query, "run Spark SQL on the tables of a store", "store", "sql"
    )
    add_command(
        "compact",
        _compact,
        "rewrite a store's tables and list the paths no longer needed",
        "store",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Cluster and resource settings come from the Spark configuration."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        _list_jobs()
        return
    if (
        options.command == "run"
        and options.target
        and not _accepts_parameter(JOBS[options.job], "target")
    ):
        parser.error(f"{options.job} writes no tables; use --save to keep its result")
    if (
        options.command == "watch"
        and not options.data
        and _accepts_parameter(STREAMS[options.stream][0], "tables")
    ):
        parser.error(f"{options.stream} needs --data")
    if options.command == "merge" and bool(options.sources) == bool(options.under):
        parser.error("merge takes either named inboxes or --under")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.action(SparkSession.getActiveSession() or build_session(), options)
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=False)
