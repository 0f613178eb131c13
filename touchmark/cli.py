"""Command-line interface for running the report and other jobs."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from inspect import getdoc, signature
from pathlib import Path

from pyspark.sql import SparkSession

from touchmark.audits.runs import compare_report_runs
from touchmark.catalog import JOB_GROUPS, JOBS, LEDGERS
from touchmark.config import Settings
from touchmark.errors import LoadError, ResumeError
from touchmark.maintenance.ledger import Layout, Ledger
from touchmark.maintenance.retention import erase_expired_customers
from touchmark.plans.mart import Mart
from touchmark.plans.report import campaign_response_report
from touchmark.plans.stages import Stage
from touchmark.session import build_session
from touchmark.sources.store import open_store
from touchmark.sources.warehouse import Warehouse
from touchmark.streaming import Pace, follow


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On invalid inputs or settings, print a one-line error and return exit code 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchmark").setLevel(logging.INFO)
    try:
        if options.command == "compare":
            _compare_runs(build_session(config=dict(options.conf)), options)
            return 0
        settings = Settings.from_dict(_read_json(options.settings))
        table_locations = _read_json(options.tables)
        spark = build_session(config=dict(options.conf))
        options.action(
            spark,
            Mart(Warehouse(spark, options.source, table_locations), settings),
            options,
        )
    except (ValueError, FileNotFoundError, ResumeError, LoadError) as error:
        print(f"touchmark: {error}", file=sys.stderr)
        return 1
    return 0


def _print_catalog() -> None:
    groups = {
        title: {job.__name__: job for job in jobs} for title, jobs in JOB_GROUPS.items()
    }
    groups["Tables for 'load' and 'follow'"] = LEDGERS
    for title, entries in groups.items():
        print(title)
        for name, entry in entries.items():
            print(f"  {name:34}{getdoc(entry).splitlines()[0].replace('``', '')}")


def _report(spark: SparkSession, mart: Mart, options: argparse.Namespace) -> None:
    campaign_response_report(
        spark,
        mart,
        options.output,
        include_mobile=options.mobile,
        rebuild_dictionary=options.rebuild_dictionary,
        start_with=options.start_with,
        stop_after=options.stop_after,
    )


def _run(spark: SparkSession, mart: Mart, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = dict(options.option)
    parameters = signature(job).parameters
    valid_options = [
        name
        for name in parameters
        if name not in ("spark", "source", "output", "settings", "contacts")
    ]
    if unknown_options := sorted(set(job_kwargs) - set(valid_options)):
        raise ValueError(
            f"{options.job} has no option {unknown_options[0]}; it takes {', '.join(valid_options) or 'none'}"
        )
    for name in valid_options:
        if (
            name not in job_kwargs
            and parameters[name].default is parameters[name].empty
        ):
            raise ValueError(f"{options.job} needs --option {name}=...")
    if "output" in parameters:
        job(spark, mart, output=options.output, **job_kwargs)
    else:
        open_store(spark, options.output).replace(
            options.job, job(spark, mart, **job_kwargs)
        )


def _compare_runs(spark: SparkSession, options: argparse.Namespace) -> None:
    differences = compare_report_runs(spark, options.old, options.new)
    open_store(spark, options.output).replace(
        "report_differences", differences
    ).groupBy("change").count().show()


def _erase(spark: SparkSession, mart: Mart, options: argparse.Namespace) -> None:
    erase_expired_customers(
        spark, mart, options.output, options.inactive_since
    ).orderBy("stage").show()


def _load(spark: SparkSession, mart: Mart, options: argparse.Namespace) -> None:
    table = _open_ledger(spark, mart, options)
    if not table.apply(
        options.number, *Warehouse(spark, options.rows).tables(*table.inputs)
    ):
        print(f"Load {options.number} was applied before; nothing changed")


def _follow(spark: SparkSession, mart: Mart, options: argparse.Namespace) -> None:
    follow(
        _open_ledger(spark, mart, options),
        options.inbox,
        Pace(options.every, options.max_files),
    ).awaitTermination()


def _compact(spark: SparkSession, mart: Mart, options: argparse.Namespace) -> None:
    _open_ledger(spark, mart, options).compact(options.max_folders)


def _open_ledger(
    spark: SparkSession, mart: Mart, options: argparse.Namespace
) -> Ledger:
    return LEDGERS[options.table](
        spark, mart, options.output, Layout(period_days=options.period_days)
    )


def _read_json(path: Path | None) -> dict:
    return json.loads(path.read_text("utf-8")) if path else {}


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchmark", description="Campaign response attribution on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    def add_command(name: str, handler, text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder with <table>.parquet, or catalog:<database>",
        )
        subparser.add_argument(
            "--tables",
            type=Path,
            help="JSON file that locates the tables which lie elsewhere",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the stored tables, or catalog:<database>",
        )
        subparser.add_argument(
            "--settings",
            type=Path,
            help="JSON file with products, channels, windows or naming rules",
        )
        subparser.add_argument(
            "--conf",
            type=_option,
            action="append",
            default=[],
            help="a Spark setting, as NAME=VALUE",
        )
        return subparser

    stages = [stage.value for stage in Stage]
    report_parser = add_command("report", _report, "build the campaign response report")
    report_parser.add_argument(
        "--no-mobile",
        dest="mobile",
        action="store_false",
        help="leave out the app's offers",
    )
    report_parser.add_argument(
        "--rebuild-dictionary",
        action="store_true",
        help="label campaigns by the naming rules",
    )
    report_parser.add_argument(
        "--start-with",
        type=int,
        choices=stages,
        help="store every stage, beginning with this one",
    )
    report_parser.add_argument(
        "--stop-after",
        type=int,
        choices=stages,
        default=stages[-1],
        help="end with this stage",
    )

    run_parser = add_command("run", _run, "run one job and store its result")
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'touchmark list'"
    )
    run_parser.add_argument(
        "--option",
        type=_option,
        action="append",
        default=[],
        help="NAME=VALUE, as JSON or plain text",
    )

    text = "store the contacts whose rows or credit differ between two stored reports"
    compare_parser = subparsers.add_parser("compare", help=text, description=text)
    compare_parser.add_argument(
        "--old", required=True, help="output place of the earlier run"
    )
    compare_parser.add_argument(
        "--new", required=True, help="output place of the later run"
    )
    compare_parser.add_argument(
        "--output", required=True, help="place for the table report_differences"
    )
    compare_parser.add_argument(
        "--conf",
        type=_option,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )

    erase_parser = add_command(
        "erase", _erase, "erase expired customers from every stored table of a run"
    )
    erase_parser.add_argument(
        "--inactive-since", required=True, help="the retention date, such as 2024-04-01"
    )

    load_parser = add_command(
        "load", _load, "apply one load of new rows to a stored table"
    )
    load_parser.add_argument("table", choices=LEDGERS)
    load_parser.add_argument(
        "--number",
        type=int,
        required=True,
        help="the load's number; each is applied once",
    )
    load_parser.add_argument(
        "--rows", required=True, help="folder with the load's rows, as <table>.parquet"
    )

    follow_parser = add_command(
        "follow", _follow, "keep a stored table current from arriving files"
    )
    follow_parser.add_argument("table", choices=LEDGERS)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder in which files arrive under <table>/"
    )
    follow_parser.add_argument(
        "--every", help="keep running and look this often, such as '10 minutes'"
    )
    follow_parser.add_argument(
        "--max-files", type=int, help="the most files per table in one micro-batch"
    )

    compact_parser = add_command(
        "compact", _compact, "merge the files that loads have added to a stored table"
    )
    compact_parser.add_argument("table", choices=LEDGERS)
    compact_parser.add_argument(
        "--max-folders",
        type=int,
        default=1,
        help="leave partitions with up to so many loads alone",
    )

    for subparser in (load_parser, follow_parser, compact_parser):
        subparser.add_argument(
            "--period-days",
            type=int,
            default=Layout.period_days,
            help="calendar days per partition",
        )
    return parser
