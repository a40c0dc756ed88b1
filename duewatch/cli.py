"""Run the reconciliation jobs from a shell or a scheduler."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from duewatch.config import RunConfig
from duewatch.named_queries import NAMED_QUERIES
from duewatch.plans.archive import MessageArchive
from duewatch.plans.export import WorklistExport
from duewatch.plans.history import SummaryHistory
from duewatch.plans.publish import publish_reports
from duewatch.plans.register import IssueRegister
from duewatch.plans.reports import REPORTS
from duewatch.reconciliation.run import Reconciliation
from duewatch.session import build_session
from duewatch.sources.catalog import Sources
from duewatch.sources.extracts import FeedLoader
from duewatch.sources.schemas import FEEDS
from duewatch.streaming.monitors import CarrierRejectRate, FeedVolume, InvoiceStage
from duewatch.streaming.payments import CloseErrors, PaymentLedger
from duewatch.streaming.requests import LatestRequests, ResendBursts, UnansweredRequests
from duewatch.streaming.summary import OverdueSummary

STREAM_JOBS = {
    "overdue_summary": OverdueSummary,
    "latest_requests": LatestRequests,
    "unanswered_requests": UnansweredRequests,
    "resend_bursts": ResendBursts,
    "payment_ledger": PaymentLedger,
    "close_errors": CloseErrors,
    "invoice_stage": InvoiceStage,
    "feed_volume": FeedVolume,
    "carrier_reject_rate": CarrierRejectRate,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the subcommand, creating a Spark session if needed."""
    args = _build_parser().parse_args(argv, Namespace(spark=spark))
    args.command(args)


def _publish(args: Namespace) -> None:
    """Reconcile the sources and replace the summary and both worklists, or some of them."""
    if not args.target and not args.reporting_database:
        raise SystemExit("publish needs --target, --reporting-database or both")
    spark, sources, config = _init_run(args)
    if args.loaded_feeds:
        loader = FeedLoader(spark, args.loaded_feeds)
        sources = sources.replace(**{feed: loader.loaded(feed) for feed in FEEDS})
    database = args.reporting_database and spark.catalog.getDatabase(
        args.reporting_database
    )
    target = args.target or f"{database.locationUri}/overdue_reports"
    publication = publish_reports(spark, sources, target, config, args.reports)
    if database:
        publication.register_tables(args.reporting_database)
    for report in args.reports:
        print(publication.folder(report))


def _archive(args: Namespace) -> None:
    """Split the message logs into an archive of settled invoices and a live part."""
    spark, sources, _ = _init_run(args)
    MessageArchive(spark, args.target).split(sources, args.cutoff)


def _export(args: Namespace) -> None:
    """Write both worklists as CSV, one folder per owner and carrier."""
    spark, sources, config = _init_run(args)
    export = WorklistExport(spark, args.target)
    export.write(Reconciliation(sources, config).reported, config)
    print(export.path())


def _backfill(args: Namespace) -> None:
    """Store the summaries of past run dates; dates that are done are skipped."""
    spark, sources, config = _init_run(args)
    SummaryHistory(spark, args.target).backfill(sources, args.dates, config)


def _register(args: Namespace) -> None:
    """Record the run's issues in the lasting issue register."""
    spark, sources, config = _init_run(args)
    IssueRegister(spark, args.target).merge(
        Reconciliation(sources, config).issues, config.run_date
    )


def _stream(args: Namespace) -> None:
    """Follow arriving feed files and keep a stored table current."""
    spark, sources, config = _init_run(args)
    job = STREAM_JOBS[args.job](spark, args.target, config)
    job.run(
        args.landing,
        sources,
        args.interval,
        args.files_per_batch,
        args.state_partitions,
    )


def _load(args: Namespace) -> None:
    """Load new CSV extracts of the feeds into typed tables."""
    FeedLoader(args.spark or build_session(), args.target).load(args.inbox)


def _query(args: Namespace) -> None:
    """Run a named query, and show its first rows or write all of them."""
    if not args.sources:
        raise SystemExit("named queries read a folder: give --sources")
    spark, _, config = _init_run(args)
    query = NAMED_QUERIES[args.name]
    query_kwargs = (
        {"config": config} if "config" in inspect.signature(query).parameters else {}
    )
    result_df = query(spark, args.sources, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in NAMED_QUERIES.items():
        print(f"{name:33}{query.__doc__}")


def _init_run(args: Namespace) -> tuple[SparkSession, Sources, RunConfig]:
    config = RunConfig(
        run_date=args.run_date,
        grace_days=args.grace_days,
        min_age_days=args.min_age_days,
        provider_label=args.provider_label,
    )
    spark = args.spark or build_session()
    if args.sources:
        return spark, Sources.from_folder(spark, args.sources), config
    reviews_database = args.reporting_database or args.database
    return (
        spark,
        Sources.from_database(spark, args.database, overrides=reviews_database),
        config,
    )


def _build_parser() -> ArgumentParser:
    defaults = RunConfig()
    run_options = ArgumentParser(add_help=False)
    source_group = run_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sources", help="folder of <table>.parquet")
    source_group.add_argument(
        "--database", help="catalog database that holds the source tables"
    )
    run_options.add_argument(
        "--reporting-database",
        help="catalog database of the report tables and, with --database, of the manual reviews",
    )
    run_options.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=defaults.run_date,
        help="default: today",
    )
    run_options.add_argument("--grace-days", type=int, default=defaults.grace_days)
    run_options.add_argument("--min-age-days", type=int, default=defaults.min_age_days)
    run_options.add_argument("--provider-label", default=defaults.provider_label)
    target_options = ArgumentParser(add_help=False)
    target_options.add_argument(
        "--target", required=True, help="folder in which the job keeps its tables"
    )

    parser = ArgumentParser(prog="duewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    publish = add_command("publish", _publish, run_options)
    publish.add_argument(
        "--target", help="folder of reports; default: the reporting database's"
    )
    publish.add_argument("--reports", nargs="+", choices=REPORTS, default=REPORTS)
    publish.add_argument(
        "--loaded-feeds", help="take the feeds from this target of `load`"
    )
    archive = add_command("archive", _archive, run_options, target_options)
    archive.add_argument(
        "cutoff", type=date.fromisoformat, help="settled before this day"
    )
    add_command("export", _export, run_options, target_options)
    backfill = add_command("backfill", _backfill, run_options, target_options)
    backfill.add_argument("dates", type=date.fromisoformat, nargs="+")
    add_command("register", _register, run_options, target_options)
    stream = add_command("stream", _stream, run_options, target_options)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder of arriving <table>/*.parquet"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--state-partitions", type=int, help="default: the shuffle partitions"
    )
    load = add_command("load", _load, target_options)
    load.add_argument("--inbox", required=True, help="folder of delivered <feed>/*.csv")
    query = add_command("query", _query, run_options)
    query.add_argument("name", choices=NAMED_QUERIES, metavar="name")
    query.add_argument("--output", help="new folder for the result, as Parquet")
    add_command("list", _list)
    return parser
