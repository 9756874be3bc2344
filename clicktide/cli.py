"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from clicktide import plans
from clicktide.session import build_session

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that take ``(spark, data_dir, ...)``, keyed by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_job = list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]
        if (
            is_job
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Return all jobs in :mod:`clicktide.plans`, keyed by name."""
    names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return dict(
        sorted(
            job
            for name in names
            for job in get_module_jobs(importlib.import_module(name)).items()
        )
    )


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into a job's keyword arguments. Non-string values are parsed as JSON."""
    parameters = {parameter.name: parameter for parameter in _get_job_parameters(job)}
    options = {}
    for assignment in assignments:
        name, separator, raw_value = assignment.partition("=")
        if not separator or name not in parameters:
            raise ValueError(
                f"cannot use {assignment!r}; {job.__name__} takes: {', '.join(parameters) or 'nothing'}"
            )
        parameter = parameters[name]
        if parameter.annotation.startswith("str"):
            options[name] = raw_value
        elif dataclasses.is_dataclass(parameter.default):
            options[name] = dataclasses.replace(
                parameter.default, **json.loads(raw_value)
            )
        else:
            options[name] = json.loads(raw_value)
    return options


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clicktide", description="Run analytics jobs over the shop's tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and their options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "options", nargs="*", metavar="name=value", help="the job's own options"
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing its start",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = _build_parser()
    jobs = jobs or find_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(
                f"{name}({', '.join(option.name for option in _get_job_parameters(job))})"
            )
            print(f"    {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'clicktide list'")
    job = jobs[args.job]
    try:
        options = parse_options(job, args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
