"""Command-line interface: ``python -m hazecast <job> <data folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from hazecast.domain import CATEGORICAL_PREDICTORS, STUDY_PERIOD, Period
from hazecast.jobs import Job, all_jobs
from hazecast.models.training import TrainingSettings
from hazecast.operators.columns import strip_column_names
from hazecast.session import build_session
from hazecast.sources.landing import land_files
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staging_scope

# Each option is added only to jobs whose signature has a parameter of the same name.
_JOB_OPTIONS = {
    "split_date": {"type": date.fromisoformat, "help": "first day of the test period"},
    "since": {
        "type": date.fromisoformat,
        "help": "messages received from this day on are the update",
    },
    "off_scale": {"type": float, "help": "the reading that 10+ counts as"},
    "categorical": {
        "nargs": "*",
        "choices": CATEGORICAL_PREDICTORS,
        "help": "predictors that get indicators",
    },
    "long_form": {
        "action": "store_true",
        "help": "write a row per feature and value instead of vectors",
    },
    "overrides": {
        "metavar": "CSV",
        "help": "headed file that assigns each station in it to a feature, index_right",
    },
    "threshold": {"type": float, "help": "the least probability that raises an alert"},
    "inverse_penalties": {
        "nargs": "+",
        "type": float,
        "help": "settings to try for logistic regression",
    },
    "depths": {
        "nargs": "+",
        "type": int,
        "help": "depths to try for trees and forests",
    },
    "max_km": {
        "type": float,
        "help": "the greatest distance over which weather is borrowed",
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files in one batch of the stream",
    },
    "partition_days": {"type": int, "help": "days per partition of the stored tables"},
    "bins": {"type": int, "help": "number of bins"},
    "count": {"type": int, "help": "rows on each side"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a ``land`` subcommand and one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Next-day air-quality risk on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    land_parser = subparsers.add_parser(
        "land", help="Turn a folder of downloaded files into the input tables."
    )
    land_parser.add_argument("raw_dir", help="folder with the downloaded files")
    land_parser.add_argument("data_dir", help="new folder for the input tables")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--output", dest="output_dir", help="folder for the job's tables"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N rows of the result"
    )
    if "period" in parameters:
        parser.add_argument(
            "--start",
            type=date.fromisoformat,
            default=STUDY_PERIOD.start,
            help="first day",
        )
        parser.add_argument(
            "--end", type=date.fromisoformat, default=STUDY_PERIOD.end, help="last day"
        )
    for field in fields(TrainingSettings) if "settings" in parameters else ():
        option = f"--{field.name.replace('_', '-')}"
        arg_type = float if field.type is float else int
        parser.add_argument(
            option,
            type=arg_type,
            default=field.default,
            help="model setting, by default %(default)s",
        )
    for name, option_kwargs in _JOB_OPTIONS.items():
        if name in parameters:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameters[name].default,
                **option_kwargs,
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. If a job does not write its own output, its result is saved under the job name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    spark = build_session(f"hazecast {args.command}")
    with staging_scope():
        if args.command == "land":
            print("\n".join(land_files(spark, args.raw_dir, args.data_dir)))
        else:
            _run_job(spark, args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = all_jobs()[args.command]
    parameters = inspect.signature(job).parameters
    options = {name: value for name, value in vars(args).items() if name in parameters}
    if "period" in parameters:
        options["period"] = Period(args.start, args.end)
    if "settings" in parameters:
        options["settings"] = TrainingSettings(
            **{
                field.name: getattr(args, field.name)
                for field in fields(TrainingSettings)
            }
        )
    if options.get("overrides"):
        options["overrides"] = strip_column_names(
            spark.read.csv(args.overrides, header=True, escape='"')
        )
    result_df = job(spark, **options)
    if args.output_dir and "output_dir" not in parameters:
        result_df = OutputFolder(spark, args.output_dir).save(args.command, result_df)
    result_df.show(args.show, truncate=False)
