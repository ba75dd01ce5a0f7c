"""Batch commands that build sessions and deliveries from stored logs and run state lookups."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from waybill.cli import options
from waybill.cli.options import OUTPUT_HELP, add_command
from waybill.functions.json_wire import TRUSTED_PREFIX
from waybill.jobs import backfill, conversion, state
from waybill.operators.formats import JsonFormat
from waybill.operators.lookups import get_store_lookups
from waybill.settings import CONSUME_TIMING, JOIN_TIMING
from waybill.sources.folders import Folder
from waybill.sources.output import Output
from waybill.sources.tables import read_with_schema, read_log

# Job name -> (job function, default timing).
_BACKFILLS = {
    "eager": (backfill.deliver_eagerly, JOIN_TIMING),
    "final": (backfill.deliver_finished, JOIN_TIMING),
    "consume": (backfill.deliver_and_consume, CONSUME_TIMING),
    "orphans": (backfill.purge_orphans, CONSUME_TIMING),
    "batches": (backfill.write_all_batches, JOIN_TIMING),
    "late-records": (backfill.set_aside_late_records, JOIN_TIMING),
    "sessions": (state.write_sessions, JOIN_TIMING),
    "changelog": (state.write_changelog, JOIN_TIMING),
    "retained": (state.write_retained, JOIN_TIMING),
    "latest": (state.write_latest, JOIN_TIMING),
}


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    parser = add_command(subparsers, "backfill", _run_backfill, output=OUTPUT_HELP)
    options.add_job_argument(
        parser, "job", {name: job for name, (job, _) in _BACKFILLS.items()}
    )
    options.add_message_options(parser)
    options.add_timing_options(parser)

    parser = add_command(
        subparsers,
        "merge",
        _merge,
        sessions="stored sessions to begin with",
        table="the merged table",
    )
    parser.add_argument(
        "--load", type=int, required=True, help="this load's number, ascending from 1"
    )
    options.add_message_options(parser)
    options.add_timing_options(parser)

    parser = add_command(
        subparsers,
        "lookup",
        _run_lookup,
        log="raw log",
        lookups="table of lookups",
        topic="the topic, which also names its store",
        output=OUTPUT_HELP,
    )
    options.add_wire_format_options(parser)
    options.add_timing_options(parser)

    parser = add_command(
        subparsers,
        "restore",
        _run_restore,
        changelog="the store's change log",
        output=OUTPUT_HELP,
    )
    parser.add_argument(
        "--trusted-prefix",
        default=TRUSTED_PREFIX,
        help="type names must start with this",
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill deliveries or sessions from a stored message log."""
    job, defaults = _BACKFILLS[args.job]
    job(
        options.messages(spark, args),
        Output(args.output),
        options.timing(args, defaults),
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Idempotently merge an incremental load of messages into a session table."""
    session_table = state.MergedSessions(
        Folder(spark, args.table), options.timing(args, JOIN_TIMING)
    )
    session_table.start_from(read_with_schema(spark, args.sessions, "stored_sessions"))
    session_table.merge(args.load, options.messages(spark, args))


def _run_lookup(spark: SparkSession, args: Namespace) -> None:
    """Run point-in-time state lookups against a raw log, each as of its request time."""
    entries_df = read_log(spark, args.log).filter(col("topic") == args.topic)
    lookups_df = get_store_lookups(
        read_with_schema(spark, args.lookups, "state_lookups"), args.topic
    )
    state.answer_lookups(
        entries_df,
        lookups_df,
        options.wire(args),
        Output(args.output),
        options.timing(args, JOIN_TIMING),
    )


def _run_restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a session store from its changelog."""
    changelog_df = read_with_schema(spark, args.changelog, "store_changelog")
    conversion.restore_store(
        changelog_df, Output(args.output), JsonFormat(args.trusted_prefix)
    )
