"""Command-line interface. Run ``python -m waybill --help`` for the list of commands."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from waybill.cli import analysis, live, logs, stored
from waybill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    args.run(build_session(f"waybill {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands. Parsing stores the selected command's handler in ``run``."""
    parser = argparse.ArgumentParser(
        prog="waybill",
        description="Assemble batches and verify them against manifests.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (live, logs, stored, analysis):
        module.add_commands(subparsers)
    return parser
