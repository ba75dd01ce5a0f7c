"""Shared CLI options and helpers that convert them to job settings."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.json_wire import TRUSTED_PREFIX
from waybill.functions.protobuf_schema import Schema
from waybill.operators.formats import JsonFormat, ProtobufFormat, WireFormat
from waybill.operators.routing import by_arrival_time, by_send_time
from waybill.settings import SECOND, Timing
from waybill.sources.tables import read_with_schema

OUTPUT_HELP = "new folder for the job's tables"

_CLOCKS = {"send": by_send_time, "arrival": by_arrival_time}
_DURATION_OPTIONS = {
    "gap_ms": "longest pause within a session",
    "grace_ms": "how long a session stays open after its gap",
    "window_ms": "how far a manifest may lie from its last record",
    "retention_ms": "how long the store keeps a session",
    "lag_ms": "how far a message may lie behind the newest of its partition",
}


def add_command(
    subparsers,
    name: str,
    run: Callable[[SparkSession, Namespace], None],
    **required: str,
) -> ArgumentParser:
    """Add a subcommand with help from ``run``'s docstring; ``required`` maps required options to their help text."""
    parser = subparsers.add_parser(
        name,
        help=get_docstring_summary(run),
        description=get_docstring_summary(run),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=run)
    for option, help_text in required.items():
        parser.add_argument(f"--{option}", required=True, help=help_text)
    return parser


def add_job_argument(
    parser: ArgumentParser, name: str, choices: Mapping[str, Callable]
) -> None:
    """Add a positional argument that selects a job, and list the available jobs in the command's help."""
    parser.add_argument(
        name, choices=choices, metavar=name.upper(), help="one of those listed below"
    )
    width = max(map(len, choices))
    parser.epilog = "\n".join(
        f"  {choice:{width}}  {get_docstring_summary(job)}"
        for choice, job in choices.items()
    )


def get_docstring_summary(job: Callable) -> str:
    """Return the first line of ``job``'s docstring as plain text."""
    return inspect.getdoc(job).splitlines()[0].replace(":attr:", "").replace("`", "")


def add_message_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`messages`."""
    parser.add_argument("--messages", required=True, help="table of typed messages")
    parser.add_argument(
        "--clock", choices=_CLOCKS, default="send", help="the time that sessions go by"
    )


def messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the stored messages, timestamped by send or arrival time according to ``--clock``."""
    return _CLOCKS[args.clock](read_with_schema(spark, args.messages, "message_log"))


def add_wire_format_options(
    parser: ArgumentParser, default_format: str = "json"
) -> None:
    """Add the options used by :func:`wire`."""
    parser.add_argument(
        "--format",
        choices=("json", "proto"),
        default=default_format,
        help="wire format",
    )
    parser.add_argument(
        "--trusted-prefix",
        default=TRUSTED_PREFIX,
        help="JSON type names must start with this",
    )
    parser.add_argument(
        "--schema-id", type=int, default=1, help="id written in Protobuf frames"
    )
    parser.add_argument(
        "--descriptor",
        type=schema_file,
        default=Schema(),
        help="your Protobuf descriptor set",
    )


def schema_file(path: str) -> Schema:
    """Load a Protobuf schema from a local descriptor set file."""
    return Schema.from_descriptor(Path(path).read_bytes())


def wire(args: Namespace, name: str | None = None) -> WireFormat:
    """Build the wire format from the CLI arguments; ``name`` overrides ``--format``."""
    if (name or args.format) == "json":
        return JsonFormat(args.trusted_prefix)
    return ProtobufFormat(args.schema_id, schema=args.descriptor)


def add_kafka_options(parser: ArgumentParser) -> None:
    """Add the option used by :func:`get_kafka_settings`."""
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="passed on to Spark's Kafka connector",
    )


def get_kafka_settings(args: Namespace) -> dict[str, str]:
    """Return extra Kafka connector options, such as per-trigger limits and security settings."""
    return dict(setting.split("=", 1) for setting in args.kafka_option)


def add_timing_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`timing`."""
    for name, help_text in _DURATION_OPTIONS.items():
        parser.add_argument(
            f"--{name.removesuffix('_ms')}",
            dest=name,
            type=float,
            metavar="SECONDS",
            help=help_text,
        )
    parser.add_argument(
        "--shared-clock",
        action="store_true",
        help="close and expire by the time of any partition",
    )


def timing(args: Namespace, defaults: Timing) -> Timing:
    """Return ``defaults`` with the CLI timing overrides applied."""
    overrides = {
        name: round(seconds * SECOND)
        for name in _DURATION_OPTIONS
        if (seconds := getattr(args, name)) is not None
    }
    return replace(defaults, **overrides, shared_clock=args.shared_clock)
