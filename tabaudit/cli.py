"""The command line. It exits with status 1 when a check fails, so that a scheduler can stop what follows."""

import inspect
import logging
import re
import sys
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabaudit.errors import CheckFailed, LayoutError
from tabaudit.functions.dates import periods_between
from tabaudit.operators.mapping import load_mapping
from tabaudit.operators.names import name_history
from tabaudit.operators.reconcile import assert_checks_passed
from tabaudit.plans import files
from tabaudit.plans.catalog import all_queries
from tabaudit.plans.retail import (
    chain,
    consolidation,
    delivered_files,
    delivery,
    file_deliveries,
    gate,
    incremental,
    ingest,
    star,
    wide_tables,
)
from tabaudit.plans.retail.model import (
    BEVERAGES,
    MAX_DELIVERY_ROWS,
    PRODUCT_NAME_COLUMNS,
    REPORTING_PERIODS,
    SALES_KEYS,
)
from tabaudit.plans.tickets import detector_files, intake, suite, taxes, tracing
from tabaudit.plans.tickets.model import EXTRA_COLUMNS, TicketData
from tabaudit.session import get_session
from tabaudit.sources.inbox import (
    WORKBOOK_PATTERN,
    list_sources,
    filter_files_by_pattern,
    read_folder,
)
from tabaudit.sources.sinks import write_json_reports, write_table
from tabaudit.sources.tables import DETAIL_TEXT_COLUMNS, Tables, read_table
from tabaudit.streaming.departures import watch_departures
from tabaudit.streaming.sales import maintain_names, maintain_totals
from tabaudit.workspace import RUNS_DIR_SETTING

SHOWN_ROWS = 50

STREAMS = {
    "totals": ("pos_detail", maintain_totals),
    "names": ("pos_detail", maintain_names),
    "departures": ("ticket_records", watch_departures),
}

Command = Callable[[Tables, Namespace], object]


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=60)


def _read_inbox_files(tables: Tables, args: Namespace) -> DataFrame:
    return (
        read_folder(tables.spark, args.inbox, args.pattern)
        if args.inbox
        else tables.read("inbox_files")
    )


def _read_channel_mapping(tables: Tables, args: Namespace) -> DataFrame:
    if args.channel_map:
        return load_mapping(
            files.read_lookup_file(
                tables.spark, args.channel_map, args.map_titles, args.map_header
            )
        )
    return consolidation.read_channel_mapping(tables.spark, tables.folder)


def _build_ticket_data(tables: Tables, args: Namespace) -> TicketData:
    return TicketData(
        tables,
        tuple(args.select),
        [Tables(tables.spark, folder) for folder in args.also],
    )


def _months(args: Namespace) -> list[str] | None:
    return periods_between(*args.months) if args.months else None


def _query(tables: Tables, args: Namespace) -> None:
    """Run a named query, and show its first rows or store all of them with its reports."""
    run = all_queries()[args.name]
    if args.out:
        tables.spark.conf.set(RUNS_DIR_SETTING, args.out)
        write_table(run(tables.spark, tables.folder), f"{args.out}/{args.name}.parquet")
    else:
        _show(run(tables.spark, tables.folder))


def _inventory(tables: Tables, args: Namespace) -> None:
    """List the workbooks that an ingest would read."""
    sources = list_sources(
        _read_inbox_files(tables, args),
        args.pattern,
        args.select,
        files.PREVIOUS_OUTPUTS,
    )
    _show(
        write_json_reports({"inventory": sources.where("selected")}, args.out)[
            "inventory"
        ]
    )


def _unpack(tables: Tables, args: Namespace) -> None:
    """Unpack workbooks into one data set of the raw sheet_rows table."""
    files.unpack_sheets(
        _read_inbox_files(tables, args), args.dataset, args.out, args.pattern
    )


def _preview(tables: Tables, args: Namespace) -> None:
    """Read only the first rows of every sheet, into a sheet_previews table that no job takes for input."""
    _show(
        files.preview_sheets(
            _read_inbox_files(tables, args), args.head, args.out, args.pattern
        )
    )


def _ingest_detail(tables: Tables, args: Namespace) -> None:
    """Bring the pos_detail table up to date with the sales workbooks that have arrived."""
    ingest.ingest_workbooks(_read_inbox_files(tables, args), args.out, args.pattern)


def _ingest_wide(tables: Tables, args: Namespace) -> None:
    """Store the unpacked wide workbooks as the wide_monthly table."""
    wide_tables.ingest_wide_sheets(tables.sheets("wide"), args.out)


def _ingest_tickets(tables: Tables, args: Namespace) -> None:
    """Store the unpacked ticket exports as the ticket_records and ticket_files tables."""
    intake.conform_ticket_sheets(
        tables.sheets("tickets"), tables.read("header_dictionary"), args.out
    )


def _ingest_delivered(tables: Tables, args: Namespace) -> None:
    """Store delivered workbooks, with or without channel columns, as the delivered_rows table."""
    delivered_files.ingest_delivered(
        filter_files_by_pattern(_read_inbox_files(tables, args), args.pattern), args.out
    )


def _ingest_detector(tables: Tables, args: Namespace) -> None:
    """Store the duplicate detector's CSV files and summary workbooks as flagged_rows and findings_rows."""
    arrivals = (
        read_folder(tables.spark, args.inbox)
        if args.inbox
        else tables.read("inbox_files")
    )
    detector_files.ingest_details(arrivals, args.out)
    detector_files.ingest_summaries(arrivals, args.out)


def _screen_tickets(tables: Tables, args: Namespace) -> None:
    """Add unpacked ticket exports to a store beside the history, and count their tickets that are already known."""
    raw = tables.sheets("tickets")
    dictionary = tables.read("header_dictionary")
    _show(
        tracing.screen_exports(raw, dictionary, tables.read("ticket_records"), args.out)
    )


def _verify_adjustments(tables: Tables, args: Namespace) -> None:
    """Trace each charge that the detector would adjust back to the ticket records."""
    _show(
        write_json_reports(
            tracing.verify_adjustments(_build_ticket_data(tables, args)), args.out
        )["evidence"]
    )


def _outlier_context(tables: Tables, args: Namespace) -> None:
    """Show where the unusually large taxes of unpacked ticket exports gather, in any of their columns."""
    context = taxes.profile_outlier_context(
        tables.sheets("tickets"),
        tables.read("header_dictionary"),
        args.above,
        args.columns,
    )
    _show(write_json_reports({"outlier_context": context}, args.out)["outlier_context"])


def _consolidate(tables: Tables, args: Namespace) -> None:
    """Total the sales lines by key and month, and reconcile the result."""
    mapping = None if args.keep_channels else _read_channel_mapping(tables, args)
    consolidation.run_consolidation(
        tables.read("pos_detail"), args.out, mapping, args.keys, args.deduplicate
    )


def _apply_load(tables: Tables, args: Namespace) -> None:
    """Merge late or resent sales files into a stored monthly aggregate."""
    emptied = tables.spark.createDataFrame(
        [(name,) for name in args.emptied], "source_file string"
    )
    incremental.MonthlyAggregate(tables.spark, args.out).apply_load(
        tables.read("pos_detail"), emptied
    )


def _export_star(tables: Tables, args: Namespace) -> None:
    """Publish the sales as a fact table with product, store and date dimensions."""
    star.export_star_schema(
        tables.read("pos_detail"),
        args.out,
        _read_channel_mapping(tables, args),
        args.strict,
    )


def _export_wide(tables: Tables, args: Namespace) -> None:
    """Publish the monthly_sales table that consolidate wrote with its months across."""
    aggregate = read_table(tables.spark, tables.path(consolidation.TABLE))
    wide_tables.export_wide_table(aggregate, args.out, _months(args))


def _deliver(tables: Tables, args: Namespace) -> None:
    """Build a scope's monthly delivery from the wide table."""
    spec = delivery.STANDING_ORDERS.get(args.scope, delivery.DeliverySpec(args.scope))
    choices = {
        "split_channels": args.split_channels,
        "in_pieces": args.pieces,
        "row_cap": args.row_cap,
    }
    spec = replace(
        spec, **{name: value for name, value in choices.items() if value is not None}
    )
    wide = tables.read("wide_monthly")
    scopes = tables.read("category_scopes")
    delivery.build_delivery(wide, scopes, spec, args.out, args.dry_run).require_passed()


def _deliver_each_file(tables: Tables, args: Namespace) -> None:
    """Build and check a delivery of every scope for each unpacked wide workbook, and fail if any is refused."""
    sheets = tables.sheets("wide")
    scopes = tables.read("category_scopes")
    outcomes = file_deliveries.deliver_each_file(sheets, scopes, args.out, args.row_cap)
    _show(outcomes)
    passed = "status IN ('delivered', 'empty') AS passed"
    assert_checks_passed(
        outcomes.selectExpr(*file_deliveries.DELIVERY, "status", passed),
        "some deliveries were not made",
    )


def _deliver_from_detail(tables: Tables, args: Namespace) -> None:
    """Build a scope's monthly delivery straight from the sales lines."""
    detail = tables.read("pos_detail")
    scopes = tables.read("category_scopes")
    periods = _months(args) or REPORTING_PERIODS
    delivery.deliver_from_detail(
        detail,
        _read_channel_mapping(tables, args),
        scopes,
        args.out,
        args.scope,
        periods,
    )


def _check_delivery(tables: Tables, args: Namespace) -> None:
    """Check delivered files against their wide workbooks, and fail if any must not be sent."""
    if args.inbox:
        _ingest_delivered(tables, args)
    delivered = (Tables(tables.spark, args.out) if args.inbox else tables).read(
        "delivered_rows"
    )
    delivered = delivered.drop(*(gate.CHANNEL_AMOUNTS if args.totals_only else ()))
    check = gate.DeliveryCheck.of(delivered, tables.read("category_scopes"), args.scope)
    reports = check.reports(None if args.skip_source else tables.sheets("wide"))
    if args.lines and not args.skip_source:
        reports["line_differences"] = check.line_differences(
            check.source(tables.sheets("wide"))
        )
    verdicts = write_json_reports(reports, args.out)["verdicts"]
    _show(verdicts)
    assert_checks_passed(verdicts, "some files must not be sent")


def _retail_chain(tables: Tables, args: Namespace) -> None:
    """Run, or resume, everything from the workbooks to both checked deliveries."""
    summary = chain.RetailPipeline(
        _read_inbox_files(tables, args),
        _read_channel_mapping(tables, args),
        tables.read("category_scopes"),
        args.out,
        pattern=args.pattern,
        periods=_months(args),
        row_cap=args.row_cap,
    ).run()
    _show(summary)
    assert_checks_passed(
        summary.selectExpr("stage", "problem", "problem IS NULL AS passed"),
        "stages failed",
    )


def _name_history(tables: Tables, args: Namespace) -> None:
    """Trace the names that some or all product codes have carried."""
    history = name_history(tables.read("pos_detail"), PRODUCT_NAME_COLUMNS, args.codes)
    _show(
        write_json_reports(
            {"name_history": history.orderBy("item_code", "pair_rank")}, args.out
        )["name_history"]
    )


def _audit_tickets(tables: Tables, args: Namespace) -> None:
    """Run, or resume, any or all of the ticket audits on the selected files."""
    options = suite.AuditOptions(
        args.out,
        args.outlier_above,
        args.sample_groups,
        tuple(args.old_system),
        tuple(args.new_system),
    )
    _show(
        suite.run_audits(
            _build_ticket_data(tables, args), options, args.audits
        ).orderBy("audit", "report")
    )


def _stream(tables: Tables, args: Namespace) -> None:
    """Bring a streamed result up to date with the files that have arrived since the last run."""
    table, maintain = STREAMS[args.result]
    maintain(tables.stream(table, args.files_per_batch), f"{args.out}/{args.result}")


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


def _period(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise ArgumentTypeError(f"{text} is not a month written YYYY-MM")
    return text


def _shared_options() -> dict[str, ArgumentParser]:
    names = ("data", "out", "inbox", "map", "months", "select", "also")
    groups = {name: ArgumentParser(add_help=False) for name in names}
    groups["data"].add_argument(
        "--data", default=".", help="folder of input tables, each <name>.parquet"
    )
    groups["out"].add_argument("--out", required=True, help="folder for the outputs")
    groups["inbox"].add_argument(
        "--inbox", help="folder tree of files to read instead of the inbox_files table"
    )
    groups["inbox"].add_argument(
        "--pattern", default=WORKBOOK_PATTERN, help="file names to read (%(default)s)"
    )
    groups["map"].add_argument(
        "--channel-map",
        help="CSV or .xlsx lookup to use instead of the channel_map table",
    )
    groups["map"].add_argument(
        "--map-titles",
        nargs=2,
        default=(),
        help="its two columns, if not the first two",
    )
    groups["map"].add_argument(
        "--map-header",
        action="store_true",
        help="its first row is a header, not a pair",
    )
    groups["months"].add_argument(
        "--months", nargs=2, type=_period, metavar=("FIRST", "LAST")
    )
    groups["select"].add_argument(
        "--select", nargs="+", default=(), help="fragments of file or folder names"
    )
    groups["also"].add_argument(
        "--also", nargs="+", default=(), help="stores of screened exports to read too"
    )
    return groups


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="tabaudit",
        description="Consolidate, audit and reconcile spreadsheet exports.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _shared_options()
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add(run: Command, *options: str) -> Callable[..., object]:
        name = run.__name__.strip("_").replace("_", "-")
        parents = [shared[group] for group in ("data", *options)]
        command = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command.add_argument

    option = add(_query)
    option("name", choices=all_queries(), metavar="NAME", help="see the list command")
    option("--out", help="folder in which to store the result and any reports")

    add(_inventory, "out", "inbox", "select")
    option = add(_unpack, "out", "inbox")
    option("--dataset", required=True, choices=("detail", "wide", "tickets"))
    option = add(_preview, "out", "inbox")
    option("--head", type=_positive, default=10, help="rows per sheet (%(default)s)")
    add(_ingest_detail, "out", "inbox")
    add(_ingest_wide, "out")
    add(_ingest_tickets, "out")
    add(_ingest_delivered, "out", "inbox")
    option = add(_ingest_detector, "out")
    option(
        "--inbox", help="folder tree of files to read instead of the inbox_files table"
    )
    add(_screen_tickets, "out")
    add(_verify_adjustments, "out", "select", "also")

    option = add(_outlier_context, "out")
    option(
        "--above",
        type=float,
        default=taxes.OUTLIER_THRESHOLD,
        help="tax that is unusually large (%(default)s)",
    )
    option(
        "--columns",
        nargs="+",
        default=EXTRA_COLUMNS,
        help="standard names or headers of the context columns",
    )

    option = add(_consolidate, "out", "map")
    keys = [column for column in DETAIL_TEXT_COLUMNS if column != "period"]
    option(
        "--keys",
        nargs="+",
        default=SALES_KEYS,
        choices=keys,
        help="columns to group by, besides the month",
    )
    option("--keep-channels", action="store_true", help="do not merge channels")
    option(
        "--deduplicate",
        action="store_true",
        help="count lines that are equal in every column once",
    )

    option = add(_apply_load, "out")
    option(
        "--emptied",
        nargs="+",
        default=(),
        help="source files of the load that have no lines any more",
    )

    option = add(_export_star, "out", "map")
    option(
        "--strict", action="store_true", help="stop if a code has several categories"
    )
    add(_export_wide, "out", "months")

    option = add(_deliver, "out")
    option("--scope", default=BEVERAGES)
    option(
        "--row-cap",
        type=_positive,
        default=MAX_DELIVERY_ROWS,
        help="rows per file (%(default)s)",
    )
    option(
        "--split-channels",
        action=BooleanOptionalAction,
        help="add dine-in and delivery columns",
    )
    option(
        "--pieces",
        action=BooleanOptionalAction,
        help="split into folders of whole months",
    )
    option(
        "--dry-run",
        action="store_true",
        help="run the checks without writing the delivery",
    )

    option = add(_deliver_from_detail, "out", "map", "months")
    option("--scope", default=BEVERAGES)

    option = add(_deliver_each_file, "out")
    option(
        "--row-cap",
        type=_positive,
        default=MAX_DELIVERY_ROWS,
        help="rows per file (%(default)s)",
    )

    option = add(_check_delivery, "out")
    option(
        "--inbox",
        help="folder of delivered workbooks to read instead of the delivered_rows table",
    )
    option(
        "--pattern",
        default=WORKBOOK_PATTERN,
        help="file names to read there (%(default)s)",
    )
    option(
        "--lines",
        action="store_true",
        help="also list every line that differs from the source",
    )
    option("--scope", default=BEVERAGES)
    option(
        "--totals-only", action="store_true", help="the files have no channel columns"
    )
    option(
        "--skip-source", action="store_true", help="only check the files in themselves"
    )

    option = add(_retail_chain, "out", "inbox", "map", "months")
    option(
        "--row-cap",
        type=_positive,
        default=MAX_DELIVERY_ROWS,
        help="rows per file (%(default)s)",
    )

    option = add(_name_history, "out")
    option(
        "--codes", nargs="+", default=(), help="product codes to trace; all by default"
    )

    option = add(_audit_tickets, "out", "select", "also")
    defaults = suite.AuditOptions
    option("--audits", nargs="+", default=tuple(suite.AUDITS), choices=suite.AUDITS)
    option(
        "--outlier-above",
        type=float,
        default=defaults.outlier_above,
        help="tax that is unusually large",
    )
    option(
        "--sample-groups",
        type=_positive,
        default=defaults.sample_groups,
        help="groups of each kind to draw",
    )
    option(
        "--old-system",
        nargs="+",
        default=defaults.old_system,
        help="file name fragments of one side",
    )
    option(
        "--new-system",
        nargs="+",
        default=defaults.new_system,
        help="file name fragments of the other side",
    )

    option = add(_stream, "out")
    option("result", choices=STREAMS)
    option("--files-per-batch", type=_positive)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, function in all_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="tabaudit: %(message)s")
    logging.getLogger("tabaudit").setLevel(logging.INFO)
    try:
        args.run(Tables(spark or get_session(), args.data), args)
    except (CheckFailed, LayoutError, FileExistsError) as problem:
        print(f"tabaudit: {problem}", file=sys.stderr)
        return 1
    return 0
