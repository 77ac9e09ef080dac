"""Command-line interface. See ``python -m chatledger --help``."""

import argparse
import logging
from collections.abc import Sequence

from chatledger.cli import jobs, operations
from chatledger.keys import MissingKeyError
from chatledger.plans.ingest.run import NoCompletedRunError
from chatledger.plans.upkeep.rollback import MissingArchivePartitionError
from chatledger.sinks.outputs import UnsupportedFormatError
from chatledger.sources.responses import NoHealthyResponseError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="chatledger")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    operations.register(subparsers)
    jobs.register(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chatledger").setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        MissingKeyError,
        MissingArchivePartitionError,
        NoCompletedRunError,
        NoHealthyResponseError,
        UnsupportedFormatError,
    ) as error:
        raise SystemExit(f"chatledger: {error}") from error
