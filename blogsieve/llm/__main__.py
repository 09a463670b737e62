"""Command-line interface: ``python -m blogsieve.llm JOB --data FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blogsieve.llm import jobs
from blogsieve.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_perplexity,
        jobs.document_quality,
        jobs.document_toxicity,
        jobs.document_secrets,
        jobs.exact_duplicate_documents,
        jobs.near_duplicate_documents,
        jobs.documents_without_repeated_lines,
        jobs.source_mix,
        jobs.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = argparse.ArgumentParser(
        prog="blogsieve.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--data", required=True, help="folder with one NAME.parquet per table"
        )
        subparser.add_argument(
            "--output", help="write Parquet here instead of showing rows"
        )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
