"""Clean, load, report on and analyse mutual-fund data."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from navforge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from navforge.datasets import NAV_HISTORY, TRANSACTIONS
from navforge.functions.text import MISSING_TOKENS
from navforge.operators.reports import REPORTS
from navforge.plans import live_prices
from navforge.plans.analytics import run_analytics_from_folder
from navforge.plans.cleaning import RefusedDeliveryError, clean_datasets
from navforge.plans.loading import load_warehouse
from navforge.plans.nightly import NightlyUpdate
from navforge.plans.refresh import STAGES, Refresh, StageNotReadyError
from navforge.plans.reporting import write_reports
from navforge.plans.statements import write_statements
from navforge.plans.transaction_files import append_files
from navforge.queries import get_query_catalog
from navforge.session import build_session
from navforge.sources.csv_checks import MalformedCsvError
from navforge.sources.csv_files import MissingColumnsError
from navforge.sources.deliveries import CSV, FILE_FORMATS, CsvOptions, stream_raw
from navforge.sources.price_responses import read_responses, stream_responses
from navforge.sources.transaction_files import read_files
from navforge.sources.warehouse import Warehouse
from navforge.streaming.clean_prices import CleanPrices
from navforge.streaming.daily_flows import DailyFlows
from navforge.streaming.drawdown_alerts import DrawdownAlerts
from navforge.streaming.landed_files import start_file_ingestion
from navforge.streaming.latest_prices import LatestPricesSink

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_FOLDER_HELP = {
    "raw": "folder of delivered Parquet tables or CSV files",
    "cleaned": "folder of cleaned datasets",
    "warehouse": "folder of the star schema",
    "landing": "folder in which new responses, files or rows land",
    "output": "folder for the results",
}

# The errors that are reported in one line, without a traceback.
_INPUT_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    MalformedCsvError,
    MissingColumnsError,
    RefusedDeliveryError,
    StageNotReadyError,
)

# The streams of raw rows, each with its job and the dataset that it follows.
_ROW_STREAMS = {
    "clean-prices": (CleanPrices, NAV_HISTORY),
    "drawdown-alerts": (DrawdownAlerts, NAV_HISTORY),
    "daily-flows": (DailyFlows, TRANSACTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("navforge").setLevel(logging.INFO)
    try:
        result = args.command(build_session(), args)
    except _INPUT_ERRORS as problem:
        raise SystemExit(f"navforge: {problem}") from problem
    if args.save:
        result.write.parquet(args.save)
        result = result.sparkSession.read.parquet(args.save)
    result.show(args.show, truncate=False)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, load, report and analyse, skipping the stages that have finished."""
    options = (
        _build_csv_options(args),
        args.format,
        _assumptions(args),
        args.exports_only,
    )
    refresh = Refresh(spark, args.raw, args.output, *options)
    return refresh.run(args.stage or tuple(STAGES), args.again)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take landed prices and files into the output of a refresh, and renew its reports and analytics."""
    return NightlyUpdate(spark, args.output, _assumptions(args)).run(args.landing)


def _statements(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write every investor's monthly statements."""
    return write_statements(spark, args.raw, args.output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the ten raw datasets and report what each rule did."""
    return clean_datasets(
        spark, args.raw, args.cleaned, _build_csv_options(args), args.format
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from the cleaned datasets."""
    return load_warehouse(spark, args.cleaned, args.warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the business reports from the star schema."""
    return write_reports(spark, args.warehouse, args.output, args.only)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export returns, metrics, the scorecard and the findings."""
    return run_analytics_from_folder(
        spark, args.cleaned, args.output, _assumptions(args), args.exports_only
    )


def _ingest_prices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one price file per fund from the landed responses of the price service."""
    return live_prices.ingest_responses(spark, args.landing, args.output)


def _merge_prices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the landed responses into the stored prices, and restate the stored returns."""
    warehouse = Warehouse(spark, args.warehouse)
    merged = live_prices.merge_prices(
        read_responses(spark, args.landing), warehouse.known_funds(), warehouse
    )
    live_prices.restate_returns(warehouse)
    return merged.groupBy("outcome").count()


def _append_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the landed transaction files that are not loaded yet."""
    warehouse = Warehouse(spark, args.warehouse)
    return append_files(
        read_files(spark, args.landing), warehouse.known_funds(), warehouse
    )


def _stream_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append transaction files as they land."""
    warehouse = Warehouse(spark, args.warehouse)
    start_file_ingestion(
        args.landing,
        warehouse.known_funds(),
        warehouse,
        args.every,
        args.files_per_batch,
    ).awaitTermination()
    return warehouse.transactions.ledger.read()


def _stream_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep each fund's latest price current as responses land."""
    latest = LatestPricesSink(spark, args.output)
    latest.follow(
        stream_responses(spark, args.landing, args.files_per_batch), args.every
    ).awaitTermination()
    return latest.read()


def _stream_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep clean prices, drawdown alerts or daily flows current as raw rows land."""
    job_type, dataset = _ROW_STREAMS[args.job]
    job = job_type(spark, args.output)
    rows = stream_raw(spark, args.landing, dataset, args.files_per_batch)
    job.follow(
        rows, Warehouse(spark, args.warehouse).known_funds(), args.every
    ).awaitTermination()
    return job.read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on raw data."""
    return get_query_catalog()[args.name](spark, args.raw)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement on the star schema."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def _assumptions(args: argparse.Namespace) -> Assumptions:
    return Assumptions(args.risk_free_rate, args.trading_days, args.market_index)


def _build_csv_options(args: argparse.Namespace) -> CsvOptions:
    return CsvOptions(args.missing_tokens, args.date_layout)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="navforge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(folder, help=_FOLDER_HELP[folder])
        sub.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default: 50)",
        )
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the whole result to a new Parquet folder",
        )
        return sub

    refresh = add(_refresh, "raw", "output")
    clean = add(_clean, "raw", "cleaned")
    refresh.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; repeatable",
    )
    refresh.add_argument(
        "--again", action="store_true", help="also run stages that have finished"
    )
    add(_load, "cleaned", "warehouse")
    report = add(_report, "warehouse", "output")
    report.add_argument(
        "--only",
        action="append",
        choices=REPORTS,
        metavar="REPORT",
        help="one of %(choices)s",
    )
    analyse = add(_analyse, "cleaned", "output")
    nightly = add(_nightly, "landing", "output")
    add(_statements, "raw", "output")
    add(_ingest_prices, "landing", "output")
    add(_merge_prices, "landing", "warehouse")
    add(_append_files, "landing", "warehouse")
    rows = add(_stream_rows, "landing", "warehouse", "output")
    rows.add_argument("--job", required=True, choices=_ROW_STREAMS)
    streams = (
        rows,
        add(_stream_files, "landing", "warehouse"),
        add(_stream_responses, "landing", "output"),
    )
    add(_query, "raw").add_argument(
        "name", choices=get_query_catalog(), metavar="name", help="one of %(choices)s"
    )
    add(_sql, "warehouse").add_argument("statement")

    for sub in (refresh, clean):
        _add_cleaning_options(sub)
    for sub in (refresh, analyse, nightly):
        _add_analytics_options(sub)
    for sub in (refresh, analyse):
        sub.add_argument(
            "--exports-only",
            action="store_true",
            help="leave out the chart tables and the findings",
        )
    for sub in streams:
        sub.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, with a batch every "1 minute", say',
        )
        sub.add_argument(
            "--files-per-batch",
            type=int,
            metavar="COUNT",
            help="default: all that have landed",
        )
    return parser


def _add_cleaning_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("cleaning").add_argument
    missing = (
        "the CSV fields that mean a missing value (default: NA, N/A, null and the like)"
    )
    add(
        "--missing-tokens",
        nargs="*",
        default=MISSING_TOKENS,
        metavar="TEXT",
        help=missing,
    )
    add(
        "--date-layout",
        action="append",
        default=[],
        help="a further layout of CSV dates, such as dd/MM/yyyy",
    )
    add(
        "--format",
        choices=FILE_FORMATS,
        default=CSV,
        help="of the cleaned datasets (default: %(default)s)",
    )


def _add_analytics_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("analytics").add_argument
    add(
        "--risk-free-rate",
        type=float,
        default=DEFAULT_ASSUMPTIONS.risk_free_rate,
        help="default: %(default)s",
    )
    add(
        "--trading-days",
        type=int,
        default=DEFAULT_ASSUMPTIONS.trading_days,
        help="default: %(default)s",
    )
    add(
        "--market-index",
        default=DEFAULT_ASSUMPTIONS.market_index,
        help="default: %(default)s",
    )
