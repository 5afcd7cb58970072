"""Command-line interface for running batch jobs, streaming jobs and SQL queries over the inputs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses.sql_reports import run_sql
from waypost.catalog import JOBS, LIVE_JOBS
from waypost.session import STREAM_SETTINGS, build_session
from waypost.sources.database import Database
from waypost.sources.folders import Folder
from waypost.sources.inputs import INPUT_COLUMNS, Inputs, read_input
from waypost.sources.results import ResultTarget
from waypost.sources.streams import read_folder_stream, read_kafka_stream
from waypost.sources.workspace import scratch_scope

# Command-line value parsers, keyed by parameter type annotation.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def _parse_input_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in INPUT_COLUMNS or not location:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=LOCATION, with INPUT one of {', '.join(INPUT_COLUMNS)}"
        )
    return name, location


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("inputs")
    group.add_argument(
        "--data", metavar="FOLDER", help="folder with an <input>.parquet for each input"
    )
    source_options = {
        "--path": "a Parquet path",
        "--table": "a catalog table",
        "--jdbc-table": "a table of the database",
    }
    for option, description in source_options.items():
        group.add_argument(
            option,
            type=_parse_input_location,
            action="append",
            default=[],
            metavar="INPUT=LOCATION",
            help=f"read one input from {description}",
        )
    group.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    group.add_argument(
        "--jdbc",
        type=Path,
        metavar="FILE",
        help="JSON object with the database's url and JDBC options",
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name != "output" and parameter.annotation in _PARSERS
    ]


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with options derived from the job's signature."""
    description = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.partition("\n")[0],
        description=description,
        allow_abbrev=False,
    )
    for parameter in _get_cli_parameters(job):
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option,
            type=_PARSERS[parameter.annotation],
            default=parameter.default,
            help="(default: %(default)s)",
        )
    _add_input_options(parser)
    parser.set_defaults(job=job)
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waypost", description="Road-traffic analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run_subparsers = commands.add_parser(
        "run", help="run a job over stored tables"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        run_parser = _add_job_parser(run_subparsers, name, job)
        run_parser.set_defaults(command=_run_batch_job, to_database=False)
        _add_result_options(run_parser)
        if output_parameter := inspect.signature(job).parameters.get("output"):
            target_group = run_parser.add_mutually_exclusive_group(required=True)
            target_group.add_argument(
                "--output", metavar="FOLDER", help="folder for the job's tables"
            )
            if output_parameter.annotation == ResultTarget:
                target_group.add_argument(
                    "--to-database",
                    action="store_true",
                    help="append to the database instead",
                )

    follow_subparsers = commands.add_parser(
        "follow", help="run a job on the live feed"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in LIVE_JOBS.items():
        follow_parser = _add_job_parser(follow_subparsers, name, job)
        follow_parser.set_defaults(command=_run_streaming_job)
        follow_parser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="folder for tables and checkpoint",
        )
        feed_group = follow_parser.add_mutually_exclusive_group(required=True)
        feed_group.add_argument(
            "--kafka",
            nargs=2,
            metavar=("SERVERS", "TOPIC"),
            help="read messages from Kafka",
        )
        feed_group.add_argument(
            "--inbox",
            metavar="FOLDER",
            help="read Parquet files of messages as they appear",
        )
        follow_parser.add_argument(
            "--feed-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
        )
        follow_parser.add_argument(
            "--interval",
            default="5 seconds",
            help="time between micro-batches (default: 5 seconds)",
        )
        follow_parser.add_argument(
            "--once", action="store_true", help="process what has arrived and stop"
        )
        follow_parser.add_argument(
            "--quiet", action="store_true", help="do not print each micro-batch"
        )

    sql_parser = commands.add_parser(
        "sql", help="run SQL text over the inputs", allow_abbrev=False
    )
    sql_parser.set_defaults(command=_run_sql_command)
    sql_parser.add_argument("text")
    _add_input_options(sql_parser)
    _add_result_options(sql_parser)
    return parser


def _build_database(options: argparse.Namespace) -> Database:
    if options.jdbc is None:
        raise SystemExit("Name the database with --jdbc")
    settings = json.loads(options.jdbc.read_text(encoding="utf-8"))
    return Database(
        settings.pop("url"), {name: str(value) for name, value in settings.items()}
    )


def _build_inputs(options: argparse.Namespace) -> Inputs:
    jdbc_tables = {
        name: (_build_database(options), table) for name, table in options.jdbc_table
    }
    return Inputs(options.data, dict(options.path), dict(options.table), jdbc_tables)


def _get_job_arguments(options: argparse.Namespace) -> dict:
    return {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_cli_parameters(options.job)
    }


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
        result = result.sparkSession.read.parquet(options.save)
    if options.show:
        result.show(options.show, truncate=False)


def _run_batch_job(spark: SparkSession, options: argparse.Namespace) -> None:
    arguments = _get_job_arguments(options)
    if "output" in options:
        arguments["output"] = (
            _build_database(options) if options.to_database else options.output
        )
    _output_result(options.job(spark, _build_inputs(options), **arguments), options)


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    required_inputs = [
        name
        for name in inspect.signature(options.job).parameters
        if name in INPUT_COLUMNS
    ]
    tables = {
        name: read_input(spark, _build_inputs(options), name)
        for name in required_inputs
    }
    job = options.job(
        Folder(spark, options.output), **tables, **_get_job_arguments(options)
    )
    if options.kafka:
        messages = read_kafka_stream(spark, *options.kafka, dict(options.feed_option))
    else:
        messages = read_folder_stream(spark, options.inbox, dict(options.feed_option))
    query = job.start(
        messages, None if options.once else options.interval, echo=not options.quiet
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _run_sql_command(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = _build_inputs(options)
    tables = {
        name: read_input(spark, inputs, name)
        for name in INPUT_COLUMNS
        if inputs.has(spark, name)
    }
    _output_result(run_sql(spark, options.text, **tables), options)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command using the given Spark session, or one built with the library's default settings."""
    options = build_parser().parse_args(arguments)
    if spark is None:
        spark = build_session(
            settings=STREAM_SETTINGS if options.command is _run_streaming_job else None,
            hive=options.hive,
        )
    with scratch_scope():
        options.command(spark, options)
