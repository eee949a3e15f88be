"""CLI for ``python -m walkmatch <job> ...``. Options are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin

from walkmatch.catalog import jobs
from walkmatch.errors import InputError
from walkmatch.runtime.session import get_session
from walkmatch.sinks.output import get_default_output_folder


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=(get_args(annotation) or [annotation])[0],
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=default,
        help=None if default is None else "default: %(default)s",
    )


def build_parser(
    offered: Mapping[str, Callable], about: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in ``offered``."""
    parser = argparse.ArgumentParser(
        prog="walkmatch",
        description=about,
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(offered.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet table"
        )
    return parser


def _resolve_argument(parameter: inspect.Parameter, options: dict[str, Any]) -> Any:
    if not dataclasses.is_dataclass(parameter.default):
        return options[parameter.name]
    fields = dataclasses.fields(parameter.default)
    return dataclasses.replace(
        parameter.default, **{f.name: options[f.name] for f in fields}
    )


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable] | None = None,
    about: str = "Sample, match and reconcile snapshots of directed graphs.",
) -> int:
    """Run a job, save its result or show the first rows, and return the exit code."""
    options = vars(build_parser(offered or jobs(), about).parse_args(argv))
    job = options["job"]
    arguments = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    spark = get_session(f"walkmatch {job.__name__}")
    if "output" in arguments and not arguments["output"]:
        inputs = [
            options[p.name] for p in _get_job_parameters(job) if p.default is p.empty
        ]
        arguments["output"] = get_default_output_folder(spark, job.__name__, *inputs)
    try:
        result = job(spark, **arguments)
    except InputError as error:
        print(f"walkmatch: {error}", file=sys.stderr)
        return 1
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(truncate=60)
    return 0
