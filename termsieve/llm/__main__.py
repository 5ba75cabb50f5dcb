"""CLI entry point for the corpus jobs: ``python -m termsieve.llm <job> <data_dir>``."""

import argparse

from termsieve import cli
from termsieve.catalog import discover_dataframe_jobs
from termsieve.llm import queries

if __name__ == "__main__":
    parser = argparse.ArgumentParser("termsieve.llm", description=queries.__doc__)
    cli.add_job_subparsers(
        parser.add_subparsers(required=True, metavar="job"),
        discover_dataframe_jobs([queries]),
    )
    cli.run(parser.parse_args())
