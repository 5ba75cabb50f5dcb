"""Command-line interface. Each command runs a job and derives its arguments from the signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termsieve.catalog import get_path_jobs, discover_dataframe_jobs

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument if it is required, otherwise as an option."""
    param_types = typing.get_args(parameter.annotation) or (parameter.annotation,)
    option = f"--{parameter.name.replace('_', '-')}"
    if param_types[0] is bool:
        parser.add_argument(option, action="store_true")
        return
    is_sequence = typing.get_origin(parameter.annotation) is Sequence
    kwargs = {"type": _PARSERS[param_types[0]], "nargs": "+" if is_sequence else None}
    if parameter.default is not parameter.empty:
        help_text = (
            "default: %(default)s" if parameter.default not in (None, ()) else None
        )
        parser.add_argument(option, default=parameter.default, help=help_text, **kwargs)
    else:
        parser.add_argument(
            option if NoneType in param_types else parameter.name, **kwargs
        )


def add_job_subparsers(subparsers, jobs: dict[str, Callable]) -> None:
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            _add_parameter(parser, parameter)
        if signature.return_annotation is DataFrame:
            parser.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "termsieve",
        description="Find the terms that tell the categories of a corpus apart.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    add_job_subparsers(subparsers, get_path_jobs())
    run_parser = subparsers.add_parser(
        "run", help="Run one of the jobs on a folder of Parquet tables."
    )
    add_job_subparsers(
        run_parser.add_subparsers(required=True, metavar="job"),
        discover_dataframe_jobs(),
    )
    return parser


def run(args: argparse.Namespace) -> None:
    """Run a parsed command. Show the first rows of a batch result unless ``--save`` is given."""
    job_kwargs = vars(args)
    job = job_kwargs.pop("job")
    output_path = job_kwargs.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termsieve").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"termsieve {job.__name__}").getOrCreate()
    result = job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run(build_parser().parse_args(argv))
