"""Command-line interface: ``python -m meterloom JOB --data-dir FOLDER [options]``.

Each job entry point is exposed as a subcommand of the same name, with its parameters as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from meterloom.session import build_session, scratch_scope

PACKAGES = ("jobs", "plans", "reports", "models", "streaming")

ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job entry points by name: public functions whose first parameter is ``spark``."""
    jobs = {}
    for package in (importlib.import_module(f"meterloom.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_local_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if (
                    is_local_public
                    and next(iter(inspect.signature(function).parameters), "")
                    == "spark"
                ):
                    jobs[name] = function
    return jobs


def build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="meterloom", description="Building energy data jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the command-line option for a job parameter.

    ``--warehouse`` is required because a scheduled job needs the state from its previous runs.
    """
    flag = f"--{parameter.name.replace('_', '-')}"
    type_kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")]
    if parameter.default is parameter.empty or parameter.name == "warehouse":
        subparser.add_argument(flag, required=True, **type_kwargs)
    elif parameter.name == "run_date":
        subparser.add_argument(
            flag, default=f"{datetime.now(UTC):%Y-%m-%d}", help="default: today"
        )
    else:
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **type_kwargs
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either preview its result or write it as Parquet to ``--output``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    jobs = discover_jobs()
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    spark = build_session()
    with scratch_scope(spark):
        try:
            result = job(spark, **options)
        except ValueError as error:
            parser.error(str(error))
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=40)
