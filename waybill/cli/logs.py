"""Commands that write, decode and convert logs and archives."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from waybill.cli import options
from waybill.cli.options import OUTPUT_HELP, add_command
from waybill.jobs import conversion, sending
from waybill.sources import kafka
from waybill.sources.output import Output
from waybill.sources.tables import read_with_schema, read_log


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    parser = add_command(
        subparsers,
        "send",
        _run_send,
        requests="table of batch requests",
        topic="the topic whose requests are sent",
        log="folder of that topic's log",
        rejects="folder for invalid requests",
    )
    parser.add_argument(
        "--partitions", type=int, help="of a new log; an existing one keeps its own"
    )
    options.add_wire_format_options(parser)

    add_command(
        subparsers,
        "frame",
        _frame,
        outbox="table of outgoing records",
        output=OUTPUT_HELP,
    )
    options.add_kafka_options(
        add_command(
            subparsers,
            "publish",
            _publish,
            log="raw log",
            kafka="bootstrap servers to send to",
        )
    )
    options.add_wire_format_options(
        add_command(
            subparsers, "ingest", _run_ingest, log="raw log", output=OUTPUT_HELP
        )
    )

    parser = add_command(
        subparsers,
        "export",
        _run_export,
        messages="table of typed messages",
        output=OUTPUT_HELP,
    )
    parser.add_argument(
        "--topics", nargs="+", required=True, help="each gets every message"
    )
    options.add_wire_format_options(parser)

    parser = add_command(
        subparsers, "transcode", _run_transcode, log="raw log", output=OUTPUT_HELP
    )
    parser.add_argument(
        "--to",
        choices=("json", "proto"),
        default="proto",
        help="wire format of the new log",
    )
    options.add_wire_format_options(parser)

    parser = add_command(
        subparsers, "migrate", _run_migrate, log="raw Protobuf log", output=OUTPUT_HELP
    )
    options.add_wire_format_options(parser, "proto")
    parser.add_argument(
        "--to-descriptor",
        type=options.schema_file,
        required=True,
        help="that of the new schema",
    )

    options.add_wire_format_options(
        add_command(
            subparsers,
            "archive",
            _run_archive,
            sessions="table of stored sessions",
            output=OUTPUT_HELP,
        )
    )
    options.add_wire_format_options(
        add_command(
            subparsers,
            "reload",
            _run_reload,
            archive="table of archived values",
            output=OUTPUT_HELP,
        )
    )


def _run_send(spark: SparkSession, args: Namespace) -> None:
    """Append one batch per request to a keyed log, skipping requests already written."""
    requests_df = read_with_schema(spark, args.requests, "batch_requests")
    sending.send_requests(
        requests_df,
        args.topic,
        options.wire(args),
        args.log,
        args.rejects,
        args.partitions,
    )


def _frame(spark: SparkSession, args: Namespace) -> None:
    """Encode outbox records as framed data and manifest messages."""
    sending.write_framed_log(spark.read.parquet(args.outbox), Output(args.output))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a stored raw log to its Kafka topics."""
    kafka.publish(
        read_log(spark, args.log), args.kafka, options.get_kafka_settings(args)
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode a raw log into typed messages and quarantine entries that fail to decode."""
    conversion.ingest(
        read_log(spark, args.log), options.wire(args), Output(args.output)
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Encode typed messages as a raw log."""
    messages_df = read_with_schema(spark, args.messages, "message_log")
    conversion.export(messages_df, options.wire(args), args.topics, Output(args.output))


def _run_transcode(spark: SparkSession, args: Namespace) -> None:
    """Convert a raw log to another wire format, preserving keys, ordering and timestamps."""
    source_format = options.wire(args)
    target_format = options.wire(args, args.to)
    conversion.transcode(
        read_log(spark, args.log), source_format, target_format, Output(args.output)
    )


def _run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a Protobuf log to a new schema and schema ID, preserving keys, ordering and timestamps."""
    source_format = options.wire(args, "proto")
    target_format = replace(source_format, schema=args.to_descriptor)
    conversion.migrate(
        read_log(spark, args.log), source_format, target_format, Output(args.output)
    )


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Serialize each stored session and its manifest into a single value."""
    conversion.archive(
        read_with_schema(spark, args.sessions, "stored_sessions"),
        options.wire(args),
        Output(args.output),
    )


def _run_reload(spark: SparkSession, args: Namespace) -> None:
    """Deserialize archived values into flattened rows."""
    conversion.reload(
        read_with_schema(spark, args.archive, "batch_archive"),
        options.wire(args),
        Output(args.output),
    )
