"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidetable.jobs.catalog import Job, all_jobs, get_job_summary
from tidetable.options import RunOptions, RunUntil
from tidetable.session import build_session, new_work_folder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in the arguments and print the first rows of its result."""
    jobs = all_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    data_dir = args.pop("input")
    show_limit = args.pop("show")
    job_params = {
        name: args.pop(name) for name in _get_job_parameters(job) if name in args
    }
    spark = spark or build_session()
    if _stores_results(job):
        if "output" not in args:
            args["output"] = new_work_folder(spark)
            print(f"Writing to {args['output']}")
        result_df = job(spark, data_dir, RunOptions(**args), **job_params)
    else:
        result_df = job(spark, data_dir, **job_params)
        if "output" in args:
            result_df.write.parquet(args["output"])
            result_df = spark.read.parquet(args["output"])
    if show_limit:
        result_df.show(show_limit, truncate=False)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidetable", description="Run a ready-made job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name,
            help=get_job_summary(job),
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        job_parser.add_argument(
            "--input", required=True, help="folder that holds the datasets"
        )
        job_parser.add_argument("--output", help="folder for the results")
        job_parser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        if _stores_results(job):
            _add_stream_options(job_parser)
        for parameter, default in _get_job_parameters(job).items():
            job_parser.add_argument(
                f"--{parameter.replace('_', '-')}",
                type=_parse_json_or_text,
                help=f"default: {default!r}",
            )
    return parser


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("options of streaming jobs")
    group.add_argument("--checkpoint", help="folder for progress and state")
    group.add_argument(
        "--until", type=RunUntil, help=", ".join(until.value for until in RunUntil)
    )
    group.add_argument("--interval", help="time between the steps of a live job")
    group.add_argument("--stop-after", help="how long a live job runs")
    group.add_argument(
        "--max-files-per-batch", type=int, help="work off a backlog in steps"
    )
    group.add_argument(
        "--live",
        action=argparse.BooleanOptionalAction,
        help="close windows by watermark",
    )
    group.add_argument(
        "--keep-late", action="store_true", help="keep the rows that come too late"
    )


def _stores_results(job: Job) -> bool:
    return "options" in inspect.signature(job).parameters


def _get_job_parameters(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_json_or_text(argument: str) -> object:
    try:
        return json.loads(argument)
    except json.JSONDecodeError:
        return argument
