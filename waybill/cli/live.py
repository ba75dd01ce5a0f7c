"""Streaming commands that resume from a checkpoint."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial, update_wrapper
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from waybill.cli import options
from waybill.jobs import applications
from waybill.jobs.state import answer_from_store
from waybill.operators.lookups import get_store_lookups
from waybill.operators.routing import (
    PARTITION_PRODUCER_KEY,
    by_arrival_time,
    by_send_time,
)
from waybill.settings import CONSUME_TIMING, JOIN_TIMING, MINUTE, Timing
from waybill.sources import kafka
from waybill.sources.folders import Folder
from waybill.sources.output import Output
from waybill.sources.tables import read_with_schema, stream_with_schema, stream_log
from waybill.streaming.consuming import ConsumeJob
from waybill.streaming.disorder import LateSessionsJob, SessionChangelogJob
from waybill.streaming.grace import GraceJoinJob
from waybill.streaming.job import find_obsolete_state_dirs
from waybill.streaming.joining import (
    FinalJoinJob,
    JoinJob,
    OverdueManifestsJob,
    SnapshotJoinJob,
)
from waybill.streaming.landing import LandingJob, union_sources
from waybill.streaming.sessions import (
    ClosedSessionsJob,
    CurrentBatchJob,
    SessionTableJob,
)
from waybill.streaming.store import SessionStore, StoreNotReady

# Kafka timestamps are usually set by producers, so clock skew and buffering can reorder them within a partition.
DEFAULT_KAFKA_LAG_MS = MINUTE

# Application name -> (factory, default wire format, default topic, default timing).
_APPLICATIONS = {
    "json-join": (applications.json_join, "json", "json", JOIN_TIMING),
    "protobuf-join": (applications.protobuf_join, "proto", "proto", JOIN_TIMING),
    "json-consume": (applications.json_consume, "json", "json_v1", CONSUME_TIMING),
    "wall-clock-join": (applications.wall_clock_join, "json", "json", JOIN_TIMING),
}

# Jobs that read typed messages: name -> (job class, timestamp assigner, default timing).
_JOBS = {
    "eager": (JoinJob, by_arrival_time, JOIN_TIMING),
    "eager-with-grace": (GraceJoinJob, by_send_time, JOIN_TIMING),
    "final": (FinalJoinJob, by_arrival_time, JOIN_TIMING),
    "consume": (ConsumeJob, by_arrival_time, CONSUME_TIMING),
    "pairs": (SnapshotJoinJob, by_arrival_time, JOIN_TIMING),
    "overdue": (OverdueManifestsJob, by_arrival_time, JOIN_TIMING),
    "closed-sessions": (ClosedSessionsJob, by_arrival_time, JOIN_TIMING),
    "session-table": (SessionTableJob, by_arrival_time, JOIN_TIMING),
    "current-batches": (CurrentBatchJob, by_arrival_time, JOIN_TIMING),
    "changelog": (SessionChangelogJob, by_send_time, JOIN_TIMING),
    "late-sessions": (LateSessionsJob, by_send_time, CONSUME_TIMING),
}

_LOCATION_OPTIONS = {
    "output": "folder for the job's tables",
    "checkpoint": "folder from which the job resumes",
}


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    for name, (build, wire_format, topic, timing) in _APPLICATIONS.items():
        run = update_wrapper(partial(_run_receive, build, timing), build)
        parser = options.add_command(subparsers, name, run, **_LOCATION_OPTIONS)
        _add_raw_source_options(parser)
        parser.add_argument("--topic", default=topic, help="the topic to read")
        parser.add_argument(
            "--on-error",
            choices=("fail", "quarantine"),
            default="fail",
            help="at an unusable entry",
        )
        parser.add_argument(
            "--receiver",
            type=resolve_name,
            metavar="MODULE:NAME",
            help="called with each delivery",
        )
        options.add_wire_format_options(parser, wire_format)
        options.add_timing_options(parser)

    parser = options.add_command(
        subparsers,
        "store",
        _run_store,
        checkpoint="its checkpoint",
        output=options.OUTPUT_HELP,
    )
    parser.add_argument("--producers", nargs="+", help="only these producers")
    parser.add_argument(
        "--latest", action="store_true", help="only each producer's newest session"
    )
    parser.add_argument(
        "--lookups",
        help="table of state lookups to answer instead, in the table 'answers'",
    )

    options.add_command(
        subparsers, "obsolete", _run_obsolete, checkpoint="a live job's checkpoint"
    )

    parser = options.add_command(subparsers, "land", _land, **_LOCATION_OPTIONS)
    _add_raw_source_options(parser)
    parser.add_argument("--topics", nargs="+", required=True, help="the topics to land")
    parser.add_argument(
        "--source-name",
        default="log",
        help="kept with each entry, as part of its identity",
    )

    parser = options.add_command(
        subparsers,
        "stream",
        _run_stream,
        messages="folder where typed messages land",
        **_LOCATION_OPTIONS,
    )
    options.add_job_argument(
        parser, "job", {name: job for name, (job, _, _) in _JOBS.items()}
    )
    _add_trigger_options(parser)
    options.add_timing_options(parser)


def _run_receive(
    build: Callable[..., applications.Application],
    defaults: Timing,
    spark: SparkSession,
    args: Namespace,
) -> None:
    application = build(
        spark,
        _entries(spark, args, [args.topic]),
        args.output,
        args.checkpoint,
        timing=options.timing(
            args,
            replace(defaults, lag_ms=DEFAULT_KAFKA_LAG_MS) if args.kafka else defaults,
        ),
        topic=args.topic,
        wire=options.wire(args),
        on_error=args.on_error,
        receiver=args.receiver,
    )
    application.start(**_get_trigger_options(args)).awaitTermination()


def _run_store(spark: SparkSession, args: Namespace) -> None:
    """Export the current sessions of a running or stopped application to the 'sessions' table."""
    try:
        if args.lookups:
            lookups_df = get_store_lookups(
                read_with_schema(spark, args.lookups, "state_lookups")
            )
            answer_from_store(args.checkpoint, lookups_df, Output(args.output))
        else:
            store = SessionStore(Folder(spark, args.checkpoint), PARTITION_PRODUCER_KEY)
            Output(args.output).write(
                "sessions", store.batches(args.producers, latest_only=args.latest)
            )
    except StoreNotReady as exc:
        raise SystemExit(f"no application has run from {args.checkpoint}") from exc


def _run_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List state directories from previous runs of a streaming job that are safe to delete."""
    for state_dir in find_obsolete_state_dirs(Folder(spark, args.checkpoint)):
        print(state_dir)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated raw entries to a landing table partitioned by topic and day."""
    entries_df = _entries(spark, args, args.topics)
    filtered_df = union_sources(
        {args.source_name: entries_df.filter(entries_df.topic.isin(args.topics))}
    )
    LandingJob(spark, args.output, args.checkpoint).start(
        filtered_df, **_get_trigger_options(args)
    ).awaitTermination()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on decoded messages."""
    job_class, assign_timestamps, defaults = _JOBS[args.job]
    job = job_class(spark, args.output, args.checkpoint, options.timing(args, defaults))
    messages_df = assign_timestamps(
        stream_with_schema(spark, args.messages, "message_log", args.max_bytes_per_step)
    )
    job.start(messages_df, **_get_trigger_options(args)).awaitTermination()


def _entries(spark: SparkSession, args: Namespace, topics: list[str]) -> DataFrame:
    if args.kafka:
        return kafka.stream_topics(
            spark, args.kafka, topics, options.get_kafka_settings(args)
        )
    return stream_log(spark, args.log, args.max_bytes_per_step)


def _get_trigger_options(args: Namespace) -> dict:
    return {"processingTime": args.every} if args.every else {"availableNow": True}


def _add_raw_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--log", help="folder where raw log files land")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers to read from"
    )
    options.add_kafka_options(parser)
    _add_trigger_options(parser)


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '30 seconds'; else catch up and stop",
    )
    parser.add_argument(
        "--max-bytes-per-step",
        type=int,
        metavar="BYTES",
        help="limit on the files taken in one step",
    )
