"""Marketplace funnel, stock and sales analytics on Spark."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from shelfpulse.jobs.backfill import backfill_reports
from shelfpulse.jobs.exports import run_photo_audit
from shelfpulse.jobs.ingest import CostStore, FunnelStore, StockStore
from shelfpulse.jobs.stages import StageError, stage
from shelfpulse.jobs.weekly_report import run_weekly_report
from shelfpulse.params import ReportParams
from shelfpulse.plans.registry import discover_queries
from shelfpulse.session import build_session
from shelfpulse.sources.sheets import scan_id_list
from shelfpulse.sources.sinks import FORMATS, write_output
from shelfpulse.sources.tables import FileSource, JdbcSource, Source, Tables
from shelfpulse.streaming.cards import CardStream
from shelfpulse.streaming.funnel import ItemVerdictStream, WeeklyFunnelStream
from shelfpulse.streaming.settlements import (
    AcquiringReleaseStream,
    SettlementMatchingStream,
)
from shelfpulse.streaming.stock import LatestStockStream

log = logging.getLogger("shelfpulse")

NUMERIC_SETTINGS = {
    "period_days": "length of the period",
    "offset_days": "days between the end of the period and the run date",
    "min_stock": "units an item needs to be judged",
    "min_coverage_pct": "share of its sizes an item needs to be judged",
    "min_impressions": "impressions an item needs to be judged",
}
STORES = {
    "funnel_daily": FunnelStore,
    "stock_daily": StockStore,
    "unit_costs": CostStore,
}
STORES_BY_LOAD_OPTION = {
    "only_new_rows": ["funnel_daily"],
    "strict": ["funnel_daily"],
    "correct": ["funnel_daily", "stock_daily"],
    "repair": ["funnel_daily", "stock_daily"],
    "min_share": ["stock_daily"],
}
STREAMS = {
    "weekly-funnel": WeeklyFunnelStream,
    "item-verdicts": ItemVerdictStream,
    "cards": CardStream,
    "latest-stock": LatestStockStream,
    "settlement-matching": SettlementMatchingStream,
    "acquiring-release": AcquiringReleaseStream,
}


def _read_json(path: Path | None) -> dict:
    return json.loads(path.read_text("utf-8")) if path else {}


@stage("settings")
def _resolve_params(
    args: Namespace, defaults: ReportParams | None = None
) -> ReportParams:
    """Resolve report parameters. CLI options override the settings file, which overrides the defaults."""
    settings = {**(asdict(defaults) if defaults else {}), **_read_json(args.settings)}
    settings.update(
        {
            name: getattr(args, name)
            for name in NUMERIC_SETTINGS
            if getattr(args, name) is not None
        }
    )
    cli_filters: dict[str, list[str]] = {}
    for facet, value in args.filter:
        cli_filters.setdefault(facet, []).append(value)
    settings["filters"] = {**(settings.get("filters") or {}), **cli_filters}
    return ReportParams.from_settings(args.run_date, settings)


def _source(spark: SparkSession, table: str, config: dict) -> Source:
    if "ingested" in config:
        return STORES[table](spark, config["ingested"]).stored()
    return JdbcSource(**config) if "url" in config else FileSource(**config)


@stage("sources")
def _create_tables(args: Namespace) -> Tables:
    spark = build_session(args.master, dict(args.conf))
    sources = {
        table: _source(spark, table, config)
        for table, config in _read_json(args.sources).items()
    }
    return Tables(spark, args.data, **sources)


def _run_report(args: Namespace) -> None:
    """Build and write the weekly outlier report."""
    params = _resolve_params(args)
    run_weekly_report(
        _create_tables(args),
        params,
        args.output,
        args.use_cache,
        args.format,
        args.strict_pages,
    )


def _run_backfill(args: Namespace) -> None:
    """Write the reports of past weeks into a history table."""
    params = _resolve_params(args)
    backfill_reports(
        _create_tables(args), params, args.first_run, args.output, args.rerun
    )


def _run_photo_audit(args: Namespace) -> None:
    """Count the photos of the listing ids in text files."""
    tables = _create_tables(args)
    run_photo_audit(
        scan_id_list(tables.spark, args.files),
        tables["card_pages"],
        args.output,
        args.format,
    )


def _run_ingest(args: Namespace) -> None:
    """Load a raw source into its partitioned table."""
    for option, supported_tables in STORES_BY_LOAD_OPTION.items():
        if getattr(args, option) and args.table not in supported_tables:
            raise ValueError(
                f"--{option.replace('_', '-')} does not apply to {args.table}"
            )
    tables = _create_tables(args)
    store = STORES[args.table](tables.spark, args.output)
    if isinstance(store, CostStore) or (isinstance(store, StockStore) and args.correct):
        store.ingest(tables[args.table])
        return
    source = tables.files(args.table) or tables[args.table]
    if args.repair:
        log.info(
            "%d loads or snapshots were written anew", store.repair(source).count()
        )
    elif isinstance(store, StockStore):
        store.refresh(source, args.min_share)
    elif args.correct:
        store.correct(source)
    else:
        store.ingest(source, args.only_new_rows, args.strict)


def _stream(args: Namespace) -> None:
    """Run a streaming job from where it last stopped."""
    job_cls = STREAMS[args.job]
    kwargs = {"params": _resolve_params(args)} if job_cls is ItemVerdictStream else {}
    query = job_cls(
        _create_tables(args),
        args.output,
        files_per_batch=args.files_per_batch,
        **kwargs,
    ).start(args.every)
    query.awaitTermination()


def _run_query(args: Namespace) -> None:
    """Run a ready-made query; write its result under the output folder, or show its first rows."""
    query = discover_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        "output": args.output,
        "first_run": args.first_run,
        "since": args.since,
        "generated_at": datetime.now(),
    }
    if "params" in query_params:
        options["params"] = _resolve_params(args, query_params["params"].default)
    kwargs = {
        name: value
        for name, value in options.items()
        if name in query_params and value is not None
    }
    tables = _create_tables(args)
    result_df = query(tables.spark, tables, **kwargs)
    if args.output:
        write_output(result_df, args.output, f"results/{args.name}", args.format)
    else:
        result_df.show(truncate=40)


def _list_queries(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_sources_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", help="folder that holds the source tables as NAME.parquet"
    )
    parser.add_argument(
        "--sources",
        type=Path,
        help="JSON file that gives other files or databases for tables",
    )


def _add_location_options(parser: ArgumentParser) -> None:
    _add_sources_option(parser)
    parser.add_argument("--output", required=True, help="folder for the job's outputs")


def _add_format_option(parser: ArgumentParser) -> None:
    parser.add_argument("--format", choices=FORMATS, default="parquet")


def _add_settings_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        "--last-run",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="JSON file with the period, thresholds and filters",
    )
    for name, help_text in NUMERIC_SETTINGS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=int, help=help_text)
    _add_key_value_option(
        parser, "--filter", "a facet and a value to keep; may be repeated"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *option_adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        _add_key_value_option(
            subparser,
            "--conf",
            "a Spark setting, which overrides the library's own; may be repeated",
        )
        subparser.add_argument(
            "--log-file", type=Path, help="also append the log to this file"
        )
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    report = add_command(
        "report",
        _run_report,
        _add_location_options,
        _add_settings_options,
        _add_format_option,
    )
    report.add_argument(
        "--use-cache", action="store_true", help="take card data from the saved cache"
    )
    report.add_argument(
        "--strict-pages",
        action="store_true",
        help="fail on any failed or unreadable card page",
    )

    backfill = add_command(
        "backfill", _run_backfill, _add_location_options, _add_settings_options
    )
    backfill.add_argument("--first-run", type=date.fromisoformat, required=True)
    backfill.add_argument(
        "--rerun", action="store_true", help="replace dates that are already written"
    )

    photo_audit = add_command(
        "photo-audit", _run_photo_audit, _add_location_options, _add_format_option
    )
    photo_audit.add_argument("files", nargs="+", help="text files with listing ids")

    ingest = add_command("ingest", _run_ingest, _add_location_options)
    ingest.add_argument("table", choices=STORES)
    mode = ingest.add_mutually_exclusive_group()
    mode.add_argument(
        "--only-new-rows",
        action="store_true",
        help="add unknown funnel files without comparing rows",
    )
    mode.add_argument(
        "--strict",
        action="store_true",
        help="refuse funnel files that share rows with vanished ones",
    )
    mode.add_argument(
        "--correct",
        action="store_true",
        help="replace every load or snapshot that the source holds",
    )
    mode.add_argument(
        "--repair",
        action="store_true",
        help="restore damaged loads or snapshots, and load nothing new",
    )
    mode.add_argument(
        "--min-share",
        type=float,
        default=0,
        help="hold back stock snapshots that shrank below this",
    )

    stream = add_command(
        "stream", _stream, _add_location_options, _add_settings_options
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '5 minutes'",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )

    query = add_command(
        "query",
        _run_query,
        _add_sources_option,
        _add_settings_options,
        _add_format_option,
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--output", help="folder for the result and for whatever else the query stores"
    )
    query.add_argument(
        "--first-run",
        type=date.fromisoformat,
        help="first week of queries over many reports",
    )
    query.add_argument(
        "--since", type=date.fromisoformat, help="first day of the price series"
    )

    add_command("list", _list_queries)
    return parser


def _configure_logging(log_file: Path | None) -> None:
    log_format = "%(asctime)s %(levelname)s %(message)s"
    logging.basicConfig(format=log_format)
    log.setLevel(logging.INFO)
    if log_file:
        handler = logging.FileHandler(log_file, encoding="utf-8")
        handler.setFormatter(logging.Formatter(log_format))
        log.addHandler(handler)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On failure, log the error with its stage name and return exit status 1."""
    args = _build_parser().parse_args(argv)
    _configure_logging(args.log_file)
    try:
        with stage(args.command):
            args.run(args)
    except StageError as error:
        log.exception("The run stopped because %s", error)
        return 1
    return 0
