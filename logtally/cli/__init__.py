"""Streaming and batch metrics over web connection logs."""

import argparse
import logging
from collections.abc import Sequence

from logtally.cli import batch, models, reports, streams
from logtally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, batch, reports, models):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logtally").setLevel(logging.INFO)
    return args.run(build_session(f"logtally {args.command}"), args) or 0
