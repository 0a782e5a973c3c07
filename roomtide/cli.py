"""Run any job by name: `python -m roomtide JOB --data DIR [--store DIR] [--output DIR] [job options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from roomtide.session import session_builder

JOB_PACKAGES = ("jobs", "plans", "reports", "streaming", "models")

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages that take (spark, data_dir, store_dir), keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"roomtide.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:3] == [
                    "spark",
                    "data_dir",
                    "store_dir",
                ]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="roomtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of the collector's tables"
        )
        subparser.add_argument(
            "--store",
            help="the folder that keeps what jobs write; without it, this is a trial run",
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else a few rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argument_options(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, data_dir, store_dir, output_dir = (
        options.pop(name) for name in ("job", "data", "store", "output")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roomtide").setLevel(logging.INFO)
    result_df = job(
        session_builder(f"roomtide {job.__name__}").getOrCreate(),
        data_dir,
        store_dir,
        **options,
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()


def _argument_options(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        return {"action": "store_true"}
    is_required = parameter.default is parameter.empty
    options = (
        {"required": True}
        if is_required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if typing.get_origin(arg_type) is tuple:
        arg_type, options["nargs"] = typing.get_args(arg_type)[0], "+"
    return options | {"type": _PARSERS.get(arg_type, arg_type)}
