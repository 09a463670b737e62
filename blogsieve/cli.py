"""Command-line interface: ``python -m blogsieve JOB --data FOLDER [--output FOLDER] [options]``."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blogsieve.jobs import JOBS
from blogsieve.schemas import TABLE_SCHEMAS
from blogsieve.session import build_session
from blogsieve.sources.folders import Folder
from blogsieve.sources.tables import resolve_table_locations


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in TABLE_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION with one of {', '.join(TABLE_SCHEMAS)}"
        )
    return name, location


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of the job, using its type annotation."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        container_type = typing.get_origin(parameter.annotation)
        type_args = typing.get_args(parameter.annotation)
        if container_type is types.UnionType:
            container_type = None
        display_default = (
            " ".join(map(str, parameter.default))
            if container_type
            else parameter.default
        )
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=type_args[0] if type_args else parameter.annotation,
            nargs=(
                (len(type_args) if container_type is tuple else "*")
                if container_type
                else None
            ),
            default=parameter.default,
            help=f"default: {'none' if display_default in ('', None) else display_default}",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="blogsieve", description="Spark jobs for blog crawls."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", metavar="FOLDER", help="folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--input",
            action="append",
            default=[],
            type=_parse_named_location,
            metavar="TABLE=LOCATION",
            help="a table stored elsewhere: a Parquet path, or json:PATH",
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write results instead of showing rows"
        )
        _add_job_options(subparser, job)
    return parser


def run_job(
    spark: SparkSession,
    name: str,
    inputs: dict[str, str],
    output: str | None,
    **options,
) -> DataFrame:
    """Run a job by name, saving its result to ``output/NAME`` unless it writes its own output."""
    job = JOBS[name]
    if "output" in inspect.signature(job).parameters:
        return job(spark, inputs, output, **options)
    if not output:
        return job(spark, inputs, **options)
    output_folder = Folder(spark, output)
    if (output_folder / name).exists():
        raise FileExistsError(
            f"{output}/{name} exists already; choose a new output folder."
        )
    result_df = job(spark, inputs, **options)
    output_folder.publish(name, lambda staging: result_df.write.parquet(staging.path))
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name, data_dir, overrides, output = (
        options.pop(key) for key in ("job", "data", "input", "output")
    )
    if not data_dir and not overrides:
        parser.error("give --data, --input or both")
    inputs = (
        resolve_table_locations(data_dir, **dict(overrides))
        if data_dir
        else dict(overrides)
    )
    spark = SparkSession.getActiveSession() or build_session()
    result_df = run_job(spark, name, inputs, output, **options)
    if output:
        print(f"{name}: results are in {output}")
    else:
        result_df.show(truncate=60)
