"""Find the small and medium companies that a fibre network reaches."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fibrescout.catalogue import get_named_queries
from fibrescout.history.prospects import compare_runs
from fibrescout.jobs.archive import HistoryArchive
from fibrescout.jobs.backfill import run_backfill
from fibrescout.jobs.call_list import run_call_list
from fibrescout.jobs.daily import Targets, run_daily
from fibrescout.jobs.gate import PublishGate
from fibrescout.jobs.register import ProspectRegister
from fibrescout.jobs.serving_sync import apply_changes, audit_serving
from fibrescout.plans.footprint import FootprintOptions
from fibrescout.plans.schema import FOOTPRINT_SCHEMA
from fibrescout.quality.deliveries import build_slice_manifest
from fibrescout.session import build_session, create_session_with_catalog
from fibrescout.sinks.day_folders import CatalogTable, DayFolders
from fibrescout.sinks.serving import ServingTable
from fibrescout.sources.base import Sources
from fibrescout.sources.definitions import (
    INVENTORY,
    RIVALS,
    SEGMENTS,
    MissingColumnError,
    MissingLoadError,
)
from fibrescout.sources.folders import FolderSources
from fibrescout.sources.landing import land_tables
from fibrescout.sources.tables import TableSources
from fibrescout.streaming.billing import BillingMatcher, ProductListAggregator
from fibrescout.streaming.feeds import FeedJob, read_feed
from fibrescout.streaming.inventory import InventoryIngest, LineTracker
from fibrescout.streaming.prospects import ProspectAnnouncer
from fibrescout.vocabulary import FREE_MONTH_RIVALS, RIVAL_COLUMNS, TARGET_SEGMENTS

log = logging.getLogger("fibrescout")

EXIT_CHECK_FAILED = 3

_FEED_JOBS = {
    "ingest": InventoryIngest,
    "lines": LineTracker,
    "products": ProductListAggregator,
    "billing": BillingMatcher,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code.

    The exit code is 1 if a source is not ready, in which case a scheduler may retry, and ``EXIT_CHECK_FAILED``
    if the quality gate blocked publication or an audit found differences.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "daily" and bool(args.jdbc_url) != bool(args.jdbc_table):
        parser.error("--jdbc-url and --jdbc-table go together")
    if (
        args.command == "query"
        and args.date
        and not _accepts_process_date(get_named_queries()[args.name])
    ):
        parser.error(f"{args.name} does not depend on a process date")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(build_session(f"fibrescout {args.command}"), args) or 0
    except (MissingLoadError, MissingColumnError) as exc:
        log.error("%s", exc)
        return 1


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Build one day's prospect table and publish it."""
    sinks = (
        _build_history(spark, args),
        _build_catalog_table(spark, args),
        _build_serving_table(spark, args),
    )
    targets = Targets(*sinks, args.export, args.export_in_parts)
    run_daily(
        _build_sources(spark, args), targets, args.date, _build_footprint_options(args)
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill past dates using the source loads available as of each date."""
    sources = _build_sources(spark, args)
    history = _build_history(spark, args)
    catalog = _build_catalog_table(spark, args)
    report = run_backfill(
        sources,
        history,
        args.dates,
        _build_footprint_options(args),
        catalog=catalog,
        resume=args.resume,
    )
    log.info(
        "Days written: %d, kept: %d, skipped: %d",
        *map(len, (report.written, report.kept, report.skipped)),
    )


def _run_quality_gate(spark: SparkSession, args: Namespace) -> int:
    """Publish to the serving table only if the day's output and source loads pass the volume checks."""
    gate = PublishGate(
        DayFolders(spark, args.record),
        _build_serving_table(spark, args),
        args.tolerance,
    )
    return (
        EXIT_CHECK_FAILED
        if gate.run(_build_sources(spark, args), args.date or date.today())
        else 0
    )


def _run_sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the serving table with a published daily partition, writing only the changed prospects."""
    apply_changes(
        _read_published_day(spark, args.history, args.date or date.today()),
        _build_serving_table(spark, args),
    )


def _run_audit(spark: SparkSession, args: Namespace) -> int:
    """List the prospects whose rows differ between the serving table and a published daily partition."""
    published_df = _read_published_day(spark, args.history, args.date or date.today())
    audit_serving(published_df, _build_serving_table(spark, args)).write.parquet(
        args.output
    )
    return 0 if spark.read.parquet(args.output).isEmpty() else EXIT_CHECK_FAILED


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the published daily partitions before a cutoff date."""
    HistoryArchive(spark, args.archive).absorb(
        DayFolders(spark, args.history), args.before, _build_catalog_table(spark, args)
    )


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore an archived daily partition as originally published."""
    HistoryArchive(spark, args.archive).restore(args.day).write.parquet(args.output)


def _run_calls(spark: SparkSession, args: Namespace) -> None:
    """Publish the lead reports and the call list for one day."""
    run_call_list(
        _build_sources(spark, args),
        args.output,
        args.date or date.today(),
        rest_days=args.rest_days,
    )


def _run_register(spark: SparkSession, args: Namespace) -> None:
    """Merge a published daily partition into the persistent prospect register."""
    ProspectRegister(spark, args.register).merge(
        _read_published_day(spark, args.history, args.date or date.today())
    )


def _run_changes(spark: SparkSession, args: Namespace) -> None:
    """List the prospects that changed between two published daily partitions."""
    old_df, new_df = (
        _read_published_day(spark, args.history, day) for day in args.dates
    )
    compare_runs(old_df, new_df).write.parquet(args.output)


def _run_manifest(spark: SparkSession, args: Namespace) -> None:
    """Show which partition of each source a run would read, with its size and age."""
    sources = FolderSources(spark, args.sources, dict(args.source))
    build_slice_manifest(sources, args.date or date.today()).show(truncate=False)


def _run_land(spark: SparkSession, args: Namespace) -> None:
    """Write flat source tables to date-partitioned source directories."""
    land_tables(TableSources(spark, args.tables), args.sources)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming source files."""
    _run_feed_job(_FEED_JOBS[args.job](spark, args.root), args)


def _announce(spark: SparkSession, args: Namespace) -> None:
    """Emit new prospects from incoming registry files."""
    static_dfs = _build_sources(spark, args).current(
        args.date or date.today(), INVENTORY, SEGMENTS, RIVALS
    )
    _run_feed_job(ProspectAnnouncer(spark, args.root, *static_dfs), args)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and write its result or show the first rows."""
    query_kwargs = {"process_date": args.date} if args.date else {}
    result = get_named_queries()[args.name](
        spark, _build_sources(spark, args), **query_kwargs
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_feed_job(job: FeedJob, args: Namespace) -> None:
    feeds = [
        read_feed(job.spark, f"{args.feeds}/{source.name}", source, args.format)
        for source in job.sources
    ]
    if args.every:
        job.follow(*feeds, every=args.every)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*feeds)


def _read_published_day(spark: SparkSession, root: str, day: date) -> DataFrame:
    history = DayFolders(spark, root)
    if not history.is_complete(day):
        raise MissingLoadError(f"{history.path(day)} is not published in full")
    return history.read_day(day, FOOTPRINT_SCHEMA)


def _accepts_process_date(query: Callable) -> bool:
    return "process_date" in inspect.signature(query).parameters


def _build_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.tables:
        return TableSources(spark, args.tables)
    return FolderSources(spark, args.sources, dict(args.source))


def _build_history(spark: SparkSession, args: Namespace) -> DayFolders:
    return DayFolders(spark, args.history, args.files_per_day)


def _build_catalog_table(spark: SparkSession, args: Namespace) -> CatalogTable | None:
    if not args.catalog_table:
        return None
    session = (
        create_session_with_catalog(spark, args.catalog_folder)
        if args.catalog_folder
        else spark
    )
    table = CatalogTable(session, args.catalog_table)
    table.warn_unless_lasting()
    return table


def _build_serving_table(spark: SparkSession, args: Namespace) -> ServingTable | None:
    if not args.jdbc_url:
        return None
    return ServingTable(
        spark,
        args.jdbc_url,
        args.jdbc_table,
        user=args.jdbc_user,
        password=args.jdbc_password_file
        and args.jdbc_password_file.read_text().rstrip("\n"),
        connections=args.jdbc_connections,
        clear_statement=args.jdbc_clear_statement,
        session_statement=args.jdbc_session_statement,
        options=dict(args.jdbc_option),
    )


def _build_footprint_options(args: Namespace) -> FootprintOptions:
    return FootprintOptions(
        target_segments=tuple(args.segment or TARGET_SEGMENTS),
        free_month_rivals=tuple(args.free_month_rival or FREE_MONTH_RIVALS),
        exact_site_key=args.exact_site_key,
        blank_line_is_vacant=args.blank_line_is_vacant,
        reserved_products=args.reserved_products,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fibrescout", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *argument_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    daily = add_command(
        "daily",
        _run_daily,
        _add_date_arg,
        _add_source_args,
        _add_publishing_args,
        _add_serving_args,
    )
    daily.add_argument(
        "--export",
        metavar="FOLDER",
        help="replace this folder with a pipe-delimited export",
    )
    daily.add_argument(
        "--export-in-parts",
        action="store_true",
        help="one file per task, each with a header",
    )

    add_required_serving_args = partial(_add_serving_args, required=True)
    gate = add_command(
        "gate",
        _run_quality_gate,
        _add_date_arg,
        _add_source_args,
        add_required_serving_args,
    )
    gate.add_argument(
        "--record",
        required=True,
        metavar="FOLDER",
        help="root of the runs' measures and decisions",
    )
    gate.add_argument(
        "--tolerance",
        type=float,
        default=0.5,
        help="allowed change in size (default: 0.5)",
    )
    add_command(
        "sync", _run_sync, _add_date_arg, _add_history_args, add_required_serving_args
    )
    add_command(
        "audit",
        _run_audit,
        _add_date_arg,
        _add_history_args,
        _add_output_arg,
        add_required_serving_args,
    )

    archive = add_command(
        "archive", _run_archive, _add_history_args, _add_catalog_args, _add_archive_arg
    )
    archive.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    restore = add_command("restore", _run_restore, _add_archive_arg, _add_output_arg)
    restore.add_argument("day", type=date.fromisoformat, metavar="YYYY-MM-DD")

    calls = add_command("calls", _run_calls, _add_date_arg, _add_source_args)
    calls.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="root of the reports and the call list",
    )
    calls.add_argument(
        "--rest-days",
        type=int,
        default=14,
        metavar="N",
        help="pause after a call (default: 14)",
    )

    backfill = add_command(
        "backfill", _run_backfill, _add_source_args, _add_publishing_args
    )
    backfill.add_argument(
        "dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    backfill.add_argument(
        "--resume", action="store_true", help="keep the days that are complete already"
    )

    register = add_command("register", _run_register, _add_date_arg, _add_history_args)
    register.add_argument(
        "--register", required=True, metavar="FOLDER", help="root of the register"
    )

    changes = add_command("changes", _run_changes, _add_history_args, _add_output_arg)
    changes.add_argument(
        "dates",
        nargs=2,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="earlier, later",
    )

    manifest = add_command(
        "manifest", _run_manifest, _add_date_arg, _add_source_override_arg
    )
    manifest.add_argument(
        "--sources",
        required=True,
        metavar="FOLDER",
        help="root of the dated source folders",
    )

    land = add_command("land", _run_land)
    land.add_argument(
        "--tables", required=True, metavar="FOLDER", help="one Parquet table per source"
    )
    land.add_argument(
        "--sources",
        required=True,
        metavar="FOLDER",
        help="where to write the source folders",
    )

    add_command("stream", _run_stream, _add_feed_args).add_argument(
        "job", choices=_FEED_JOBS
    )
    add_command("announce", _announce, _add_date_arg, _add_source_args, _add_feed_args)

    query = add_command("query", _run_query, _add_source_args)
    query.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--date",
        type=date.fromisoformat,
        help="process date, if not the default report date",
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _add_date_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date", type=date.fromisoformat, help="process date (default: today)"
    )


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--sources", metavar="FOLDER", help="root of the dated source folders"
    )
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="one Parquet table per source"
    )
    _add_source_override_arg(parser)


def _add_source_override_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=FOLDER",
        help="a source that lies outside --sources",
    )


def _add_history_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history", required=True, metavar="FOLDER", help="root of the published days"
    )


def _add_archive_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--archive", required=True, metavar="FOLDER", help="root of the archive"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )


def _add_catalog_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog-table", metavar="NAME", help="external table over the history"
    )
    parser.add_argument(
        "--catalog-folder",
        metavar="FOLDER",
        help="keep the catalog here, if Spark has no metastore",
    )


def _add_publishing_args(parser: ArgumentParser) -> None:
    _add_history_args(parser)
    _add_catalog_args(parser)
    parser.add_argument(
        "--files-per-day", type=int, metavar="N", help="default: one file per task"
    )
    parser.add_argument(
        "--segment", action="append", help=f"default: {', '.join(TARGET_SEGMENTS)}"
    )
    parser.add_argument(
        "--free-month-rival",
        action="append",
        choices=RIVAL_COLUMNS,
        help=f"default: {', '.join(FREE_MONTH_RIVALS)}",
    )
    parser.add_argument(
        "--exact-site-key",
        action="store_true",
        help="keep look-alike vacant sites apart",
    )
    parser.add_argument(
        "--blank-line-is-vacant",
        action="store_true",
        help="label vacant ports by capacity",
    )
    parser.add_argument(
        "--reserved-products",
        action="store_true",
        help="add the reserved product columns",
    )


def _add_serving_args(parser: ArgumentParser, required: bool = False) -> None:
    group = parser.add_argument_group("serving database")
    group.add_argument("--jdbc-url", required=required, metavar="URL")
    group.add_argument("--jdbc-table", required=required, metavar="NAME")
    group.add_argument("--jdbc-user", metavar="USER")
    group.add_argument(
        "--jdbc-password-file",
        type=Path,
        metavar="FILE",
        help="keeps it off the command line",
    )
    group.add_argument(
        "--jdbc-connections", type=int, default=2, metavar="N", help="default: 2"
    )
    group.add_argument(
        "--jdbc-clear-statement",
        metavar="SQL",
        help="empties the table in place of TRUNCATE",
    )
    group.add_argument(
        "--jdbc-session-statement",
        metavar="SQL",
        help="runs on a connection before it reads",
    )
    group.add_argument(
        "--jdbc-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
    )


def _add_feed_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feeds", required=True, metavar="FOLDER", help="holds one folder per source"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "orc"),
        default="parquet",
        help="of the arriving files",
    )
    parser.add_argument(
        "--root",
        required=True,
        metavar="FOLDER",
        help="for the job's tables and checkpoints",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes'; default: catch up",
    )
