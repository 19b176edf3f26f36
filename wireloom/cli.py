"""Command-line interface: ``python -m wireloom JOB --data FOLDER``."""

import argparse
import inspect
import os
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from wireloom.catalog import JOBS
from wireloom.runtime.session import build_session
from wireloom.sinks.console import PREVIEW_ROWS, print_preview
from wireloom.sinks.jdbc import Database
from wireloom.sources.feed import EARLIEST, KafkaFeed
from wireloom.streaming.job import Subscription

# Read credentials from the environment to keep them out of process lists and shell history.
JDBC_ENV_VARS = {"user": "WIRELOOM_JDBC_USER", "password": "WIRELOOM_JDBC_PASSWORD"}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, then save its result or print a preview of it."""
    args = build_parser(jobs).parse_args(argv)
    spark = build_session(f"wireloom {args.job}", args.master, dict(args.conf))
    result = jobs[args.job](spark, args.data, **get_job_options(args, jobs))
    if args.save:
        result.write.parquet(args.save)
    else:
        print_preview(result, args.job, args.rows)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wireloom", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def get_job_options(
    args: argparse.Namespace, jobs: Mapping[str, Callable] = JOBS
) -> dict[str, Any]:
    """Build the keyword arguments for the selected job."""
    arg_values = vars(args)
    feed = None
    if arg_values.get("kafka"):
        feed = KafkaFeed(
            *args.kafka, arg_values.get("kafka_partitions", 1), dict(args.kafka_option)
        )
    options = {
        "output_dir": arg_values.get("output"),
        "feed": feed,
        "file_name": arg_values.get("file"),
    }
    if "start" in arg_values:
        start = int(args.start) if args.start.isdigit() else args.start
        options["subscription"] = Subscription(feed, start, args.every)
    if arg_values.get("jdbc_url"):
        credentials = {
            key: os.environ[env_var]
            for key, env_var in JDBC_ENV_VARS.items()
            if env_var in os.environ
        }
        options["database"] = Database(
            args.jdbc_url, options={**credentials, **dict(args.jdbc_option)}
        )
    job_params = inspect.signature(jobs[args.job]).parameters
    return {name: value for name, value in options.items() if name in job_params}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    job_params = inspect.signature(job).parameters
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--data", required=True, help="the folder with the inputs")
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="the number of rows to print"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    if "output_dir" in job_params:
        parser.add_argument(
            "--output",
            help="keep tables and progress in this folder; reuse it to resume",
        )
    if "file_name" in job_params:
        parser.add_argument(
            "--file", help="give this one extract as a table with its own columns"
        )
    if "subscription" in job_params or "feed" in job_params:
        parser.add_argument(
            "--kafka",
            nargs=2,
            metavar=("SERVERS", "TOPIC"),
            help="use a Kafka topic as the feed",
        )
        parser.add_argument(
            "--kafka-option",
            help="an option of Spark's Kafka connector",
            **key_value_kwargs,
        )
    if "feed" in job_params:
        parser.add_argument(
            "--kafka-partitions",
            type=int,
            default=1,
            help="the topic's number of partitions",
        )
    if "subscription" in job_params:
        parser.add_argument(
            "--start",
            default=EARLIEST,
            help="earliest, latest or an offset; first run only",
        )
        parser.add_argument(
            "--every",
            help="keep running, with a batch this often, such as '30 seconds'",
        )
    if "database" in job_params:
        parser.add_argument("--jdbc-url", help="load the facts into this database")
        parser.add_argument(
            "--jdbc-option", help="an option of Spark's JDBC source", **key_value_kwargs
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
