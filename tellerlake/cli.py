"""The command line: run a warehouse over a landing folder, or any single job over a data folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.rules import CustomerPolicy
from tellerlake.layers.build import (
    build_warehouse,
    register_warehouse,
    refresh_warehouse,
)
from tellerlake.plans import (
    audits,
    compliance,
    loads,
    migration,
    models,
    reports,
    streams,
    tables,
    warehouse,
)
from tellerlake.quality.changes import compute_control_totals
from tellerlake.quality.loads import load_history, refresh_history
from tellerlake.quality.validation import validate_warehouse
from tellerlake.reports.stored import (
    DASHBOARD_REPORTS,
    HISTORY_REPORTS,
    run_reports,
    store_reports,
)
from tellerlake.reports.views import VIEWS, view
from tellerlake.schema.tables import BRONZE, LOAD_LOG, REFRESH_LOG
from tellerlake.session import build_session
from tellerlake.sources.json_files import STRICT_JSON, JsonFormat
from tellerlake.sources.landing import FileFilter, LandingFolder
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.ingest import ingest_status, stream_warehouse
from tellerlake.streaming.queries import GOLD_LAG, SILVER_LAG

_JOB_MODULES = (
    loads,
    tables,
    warehouse,
    streams,
    reports,
    compliance,
    audits,
    models,
    migration,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig()
    logging.getLogger("tellerlake").setLevel(logging.INFO)
    return arguments.handler(build_session(arguments.master), arguments) or 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    options = {"output_dir": arguments.warehouse} if writes_tables else {}
    _save_or_show(job(spark, arguments.data, **options), arguments)


def _build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = _get_warehouse(spark, arguments)
    landing = _get_landing_folder(spark, arguments)
    json_format = _get_json_format(arguments)
    policy = _load_policy(arguments)
    build_warehouse(
        target, landing, json_format, arguments.reload, arguments.strict, policy
    )
    compute_control_totals(target).show(truncate=False)


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    refresh_warehouse(_get_warehouse(spark, arguments), full=arguments.full)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    stream_warehouse(
        _get_warehouse(spark, arguments),
        _get_landing_folder(spark, arguments),
        _get_json_format(arguments),
        until_caught_up=arguments.until_caught_up,
        silver_lag=arguments.silver_lag,
        gold_lag=arguments.gold_lag,
    )


def _view(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _save_or_show(
        view(arguments.name, _get_warehouse(spark, arguments).star()), arguments
    )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    runner = store_reports if arguments.store else run_reports
    _save_or_show(
        runner(_get_warehouse(spark, arguments), [arguments.name])[arguments.name],
        arguments,
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = replace(
        _get_warehouse(spark, arguments), database=arguments.database or "default"
    )
    register_warehouse(target, _load_policy(arguments))
    spark.catalog.setCurrentDatabase(target.database)
    _save_or_show(spark.sql(arguments.query), arguments)


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    validation = validate_warehouse(_get_warehouse(spark, arguments))
    _save_or_show(
        validation.results.orderBy("passed", "table_name", "check_name"), arguments
    )
    return 0 if validation.passed() else 1


def _status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = _get_warehouse(spark, arguments)
    status = ingest_status(target, _get_landing_folder(spark, arguments))
    print(", ".join(f"{name}: {value}" for name, value in status._asdict().items()))
    load_history(target.table(LOAD_LOG).read(), target.table(BRONZE).read()).show(
        truncate=False
    )
    refresh_history(target.table(REFRESH_LOG).read(), count=1).show(truncate=False)


def _get_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark, arguments.warehouse, arguments.table_prefix, arguments.database
    )


def _get_landing_folder(
    spark: SparkSession, arguments: argparse.Namespace
) -> LandingFolder:
    file_filter = FileFilter(arguments.file_prefix, (arguments.file_suffix,))
    return LandingFolder(spark, arguments.landing, file_filter)


def _get_json_format(arguments: argparse.Namespace) -> JsonFormat:
    return JsonFormat(arguments.compression, **dict.fromkeys(arguments.json, True))


def _load_policy(arguments: argparse.Namespace) -> CustomerPolicy:
    config = (
        json.loads(arguments.policy.read_text(encoding="utf-8"))
        if arguments.policy
        else {}
    )
    return CustomerPolicy.from_config(config)


def _save_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_opts.add_argument(
        "--table-prefix", default="", help="put before every table name"
    )
    warehouse_opts.add_argument(
        "--database", help="catalog database to publish tables and views in"
    )

    landing_opts = argparse.ArgumentParser(add_help=False)
    landing_opts.add_argument(
        "--landing", required=True, help="folder in which extracts arrive"
    )
    landing_opts.add_argument(
        "--file-prefix", default="", help="how wanted file names start"
    )
    landing_opts.add_argument(
        "--file-suffix", default=".json", help="how wanted file names end"
    )
    landing_opts.add_argument(
        "--compression", default="none", choices=["none", "gzip", "auto"]
    )
    json_flags = [name for name, value in vars(STRICT_JSON).items() if value is False]
    landing_opts.add_argument(
        "--json", nargs="+", default=[], choices=json_flags, help="format options"
    )

    policy_opts = argparse.ArgumentParser(add_help=False)
    policy_opts.add_argument(
        "--policy", type=Path, help="JSON file of rules for the SQL functions"
    )

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--show", type=int, default=40, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="tellerlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, parents: list, summary: str):
        subparser = subparsers.add_parser(name, parents=parents, help=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    build_cmd = add_command(
        "build",
        _build,
        [warehouse_opts, landing_opts, policy_opts],
        "load new files, refresh all layers",
    )
    build_cmd.add_argument(
        "--reload", action="store_true", help="forget all earlier loads first"
    )
    build_cmd.add_argument(
        "--strict", action="store_true", help="fail on an unconvertible value"
    )

    refresh_cmd = add_command(
        "refresh", _refresh, [warehouse_opts], "refresh silver and gold without loading"
    )
    refresh_cmd.add_argument(
        "--full", action="store_true", help="rebuild them from all of bronze"
    )

    stream_cmd = add_command(
        "stream", _stream, [warehouse_opts, landing_opts], "keep all layers current"
    )
    stream_cmd.add_argument(
        "--until-caught-up", action="store_true", help="stop when nothing is left"
    )
    stream_cmd.add_argument("--silver-lag", default=SILVER_LAG)
    stream_cmd.add_argument("--gold-lag", default=GOLD_LAG)

    view_cmd = add_command(
        "view", _view, [warehouse_opts, output_opts], "query an analytic view"
    )
    view_cmd.add_argument("name", choices=VIEWS)

    report_cmd = add_command(
        "report",
        _report,
        [warehouse_opts, output_opts],
        "run a dashboard or history report",
    )
    report_cmd.add_argument("name", choices=[*DASHBOARD_REPORTS, *HISTORY_REPORTS])
    report_cmd.add_argument(
        "--store", action="store_true", help="keep it as a table of the warehouse"
    )

    sql_cmd = add_command(
        "sql",
        _sql,
        [warehouse_opts, policy_opts, output_opts],
        "query the tables, views and functions",
    )
    sql_cmd.add_argument("query")

    add_command(
        "validate",
        _validate,
        [warehouse_opts, output_opts],
        "run the checks; exit with 1 if any fails",
    )
    add_command(
        "status",
        _status,
        [warehouse_opts, landing_opts],
        "show ingestion, recent loads and refreshes",
    )

    subparsers.add_parser("jobs", help="list the jobs")
    run_cmd = add_command("run", _run, [output_opts], "run a job over a data folder")
    run_cmd.add_argument("job", choices=all_jobs(), metavar="job")
    run_cmd.add_argument("--data", required=True, help="folder of input tables")
    run_cmd.add_argument(
        "--warehouse", help="where the job stores its tables, if it stores any"
    )
    return parser
