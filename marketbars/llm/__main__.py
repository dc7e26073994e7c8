"""CLI for the corpus jobs: `python -m marketbars.llm list` and `python -m marketbars.llm run`."""

import argparse
import sys
from collections.abc import Sequence

from marketbars.cli import add_job_commands, dispatch, discover_jobs
from marketbars.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="marketbars.llm", description="Training corpora on Spark."
    )
    add_job_commands(parser.add_subparsers(required=True), discover_jobs(queries))
    return dispatch(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
