"""Command-line interface for the corpus jobs: ``python -m waypost.llm JOB --data FOLDER --save PATH``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waypost.llm.queries import JOBS
from waypost.session import build_session
from waypost.sources.workspace import scratch_scope


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a job and write its full result, using the given Spark session or one built with the library's defaults."""
    parser = argparse.ArgumentParser(
        prog="waypost.llm", description="Corpus preparation on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="folder with the Parquet tables",
        )
        job_parser.add_argument(
            "--save",
            required=True,
            metavar="PATH",
            help="new Parquet folder for the result",
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(arguments)
    with scratch_scope():
        options.job(spark or build_session(), options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()
