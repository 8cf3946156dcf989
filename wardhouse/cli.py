"""Run a job from the command line: ``python -m wardhouse <job> --source <folder> ...``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from wardhouse.session import build_session
from wardhouse.sources.synthetic import generate_source

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "reports", "quality", "streaming", "learning")
_INPUT_PARAMETERS = ("source", "warehouse_dir", "landing_dir")
_PARSERS = {date: date.fromisoformat, int: int, float: float}


def find_jobs() -> dict[str, Job]:
    """Find all public functions that take a session and a data location and return a DataFrame."""
    jobs = {generate_source.__name__: generate_source}
    for package in (import_module(f"wardhouse.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name), inspect.isfunction)
            jobs.update(
                (name, function) for name, function in members if _is_job(function)
            )
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="wardhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument("--checkpoint-dir", help="sets spark.checkpoint.dir")
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="otherwise, rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, output_dir, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    checkpoint_dir = options.pop("checkpoint_dir")
    result = job(
        build_session(
            settings=checkpoint_dir and {"spark.checkpoint.dir": checkpoint_dir}
        ),
        **options,
    )
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and signature.return_annotation is DataFrame
        and list(signature.parameters)[:2]
        in [["spark", name] for name in _INPUT_PARAMETERS]
    )


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    types = _flatten_annotation(parameter.annotation)
    required = parameter.default is parameter.empty
    value_kwargs = {
        "type": next((_PARSERS[type_] for type_ in types if type_ in _PARSERS), str),
        "nargs": "*" if Sequence in types else None,
    }
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **(
            {"action": argparse.BooleanOptionalAction}
            if bool in types
            else value_kwargs
        ),
        required=required,
        default=None if required else parameter.default,
        help=None if required else "default: %(default)s",
    )


def _flatten_annotation(annotation: object) -> list[object]:
    nested_types = (
        type_
        for argument in get_args(annotation)
        for type_ in _flatten_annotation(argument)
    )
    return [get_origin(annotation) or annotation, *nested_types]
