"""Command-line interface: ``python -m matinee JOB --data DIR [--warehouse DIR] [job options]``."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from matinee import plans, streaming
from matinee.session import build_session

JOB_PARAMETERS = ["spark", "data_dir", "warehouse_dir"]

# Options that set a job's run time. The CLI defaults them to None, so the job uses the system time.
CLOCK_OPTIONS = ("run_at", "today")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions with a job signature in ``plans`` and ``streaming``, by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3] == JOB_PARAMETERS
    }


def _get_type_parser(arg_type: type) -> tuple[Callable[[str], object], str]:
    """Return the string parser and the argparse metavar for ``arg_type``."""
    if arg_type in (dt.date, dt.datetime):
        return arg_type.fromisoformat, arg_type.__name__.upper()
    if not issubclass(arg_type, tuple):
        return arg_type, arg_type.__name__.upper()
    parsers = [
        _get_type_parser(hint)[0] for hint in typing.get_type_hints(arg_type).values()
    ]

    def comma_separated(text: str) -> tuple:
        parts = text.split(",", len(parsers) - 1)
        return arg_type(
            *(parse(part) for parse, part in zip(parsers, parts, strict=True))
        )

    return comma_separated, ",".join(arg_type._fields).upper()


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        arg_type = hints[name]
        nargs = None
        if arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
            continue
        if isinstance(arg_type, UnionType):
            (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
        if typing.get_origin(arg_type) is Sequence:
            (arg_type,), nargs = typing.get_args(arg_type), "+"
        parse, metavar = _get_type_parser(arg_type)
        default, help_text = (
            (None, "now") if name in CLOCK_OPTIONS else (default, default)
        )
        help_text = f"default: {help_text}"
        parser.add_argument(
            flag,
            type=parse,
            nargs=nargs,
            default=default,
            metavar=metavar,
            help=help_text,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="matinee", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", required=True, help="folder of the extracts")
        subparser.add_argument(
            "--warehouse",
            help="folder of the published tables; without it, a trial run",
        )
        subparser.add_argument(
            "--output", help="new folder for the result; without it, a preview"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, and write or preview its result."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, warehouse_dir, output, output_format, master = (
        options.pop(name)
        for name in ("job", "data", "warehouse", "output", "format", "master")
    )
    result = job(build_session(master), data_dir, warehouse_dir, **options)
    if output:
        result.write.format(output_format).option("header", True).save(output)
    else:
        result.show(truncate=False)
