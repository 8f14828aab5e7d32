"""Command-line interface to run jobs, refresh a warehouse from CSV files and inspect it."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from larder.catalog import get_jobs
from larder.plans.ingest.exports import inspect_exports
from larder.plans.overview import list_versions, summarise_layers
from larder.plans.refresh import refresh
from larder.session import cluster_session, local_session
from larder.sources.warehouse import LAYERS, RESULTS, Warehouse

MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using the given Spark session or creating one."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    spark = spark or (
        local_session(options.cores) if options.cores else cluster_session()
    )
    options.handler(spark, options)


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    **settings: Any,
) -> DataFrame:
    """Run a job by name. If `output` is set, also write the result there as `results/<name>`."""
    job = get_jobs()[name]
    job_params = list(inspect.signature(job).parameters)[2:]
    unknown_settings = sorted(settings.keys() - set(job_params))
    if unknown_settings:
        raise ValueError(
            f"{name} has no setting {unknown_settings[0]}; it takes {job_params}"
        )
    if "output" in job_params:
        settings["output"] = output
    result_df = job(spark, data_dir, **settings)
    return (
        Warehouse(spark, output).store(RESULTS, name, result_df)
        if output
        else result_df
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(
        run_job(spark, options.job, options.data, options.output, **dict(options.set))
    )


def _inspect(spark: SparkSession, options: argparse.Namespace) -> None:
    for report_df in inspect_exports(Warehouse(spark, options.output), options.landing):
        _show(report_df)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(
        refresh(
            spark,
            options.landing,
            options.output,
            options.fraction,
            options.model_fraction,
        )
    )


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(summarise_layers(Warehouse(spark, options.output)))


def _show_history(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(
        list_versions(
            Warehouse(spark, options.output).table(options.layer, options.table)
        )
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.output)
    for layer in filter(warehouse.table_names, LAYERS):
        for view in warehouse.publish(layer):
            print(view)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=48)


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError as error:
        raise argparse.ArgumentTypeError(
            f"{text} is not NAME=VALUE with a JSON value"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="larder", description="Grocery order analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")

    def add_command(name: str, handler: Any, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--output", required=name != "run", help="warehouse folder"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    run_cmd = add_command("run", _run, "run one job")
    run_cmd.add_argument("job", choices=get_jobs(), metavar="JOB")
    run_cmd.add_argument(
        "--data", required=True, help="folder of Parquet tables, or a warehouse"
    )
    run_cmd.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        help="job setting, as NAME=VALUE",
    )

    inspect_cmd = add_command(
        "inspect", _inspect, "check CSV files before loading them"
    )
    inspect_cmd.add_argument(
        "--landing", required=True, help="folder with the CSV exports"
    )

    refresh_cmd = add_command(
        "refresh", _refresh, "build every table and model from CSV files"
    )
    refresh_cmd.add_argument(
        "--landing", required=True, help="folder with the CSV exports"
    )
    refresh_cmd.add_argument(
        "--fraction", type=float, default=1.0, help="share of customers to keep"
    )
    refresh_cmd.add_argument(
        "--model-fraction", type=float, default=1.0, help="share of lines to model"
    )

    history_cmd = add_command("history", _show_history, "list the versions of a table")
    history_cmd.add_argument("layer", choices=LAYERS)
    history_cmd.add_argument("table")

    add_command("tables", _list_tables, "list the stored tables with their sizes")
    add_command("publish", _publish, "make the stored tables known to the SQL catalog")
    return parser
