"""Command-line interface for running jobs with a given input, output directory and settings."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from hailgrid.cli import commands
from hailgrid.runtime.session import session_builder

logger = logging.getLogger("hailgrid")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "hailgrid", description="Taxi demand over space and time."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, (handler, options) in commands.COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, logging an error and returning 1 if it rejects an argument or path."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(session_builder().getOrCreate(), args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_ALREADY_EXISTS", "PATH_NOT_FOUND"):
            raise
        logger.error("%s", error)
        return 1
    return 0
