"""End-to-end queries that run the receiving applications on raw logs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from waybill.jobs import applications, sending
from waybill.jobs.applications import Application
from waybill.jobs.state import answer_from_store, answer_lookups
from waybill.operators.batches import flatten_records, headers
from waybill.operators.formats import JsonFormat, ProtobufFormat, WireFormat
from waybill.operators.framing import validate_requests
from waybill.operators.lookups import get_store_lookups
from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import new_scratch_folder
from waybill.queries.common import (
    ARRIVAL_MS_EXPR,
    LOG_MIDPOINT_MS,
    ReplayedRun,
    explode_lookup_results,
)
from waybill.settings import DAY
from waybill.sources.output import Output
from waybill.sources.tables import read_table
from waybill.streaming.delivery import DirectoryReceiver

_MANIFEST_COLUMNS = ("log_partition", "producer_id", "manifest_seq AS manifest_offset")


def json_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the JSON log through the join application and return the records of every delivery.

    A batch is emitted as soon as its session's record count matches that of a manifest within the join
    window. There is one row per delivered record, so a record is duplicated if a retried manifest
    redelivers it. Entries that cannot be decoded are quarantined.
    """
    job = _run(
        applications.json_join, read_table(spark, tables_dir, "json_log"), "json"
    ).job
    return flatten_records(job.deliveries.read().drop("body_producer_id")).selectExpr(
        *_MANIFEST_COLUMNS,
        "seq AS record_offset",
        "pos",
        "payload",
        "total_records",
        "latency_ms",
    )


def stream_join_with_lagging_partitions(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Run the JSON join application with odd partitions lagging two days behind the even ones.

    This simulates a broker serving a backlog. The application is not configured for the lag, but still
    produces the same deliveries as :func:`json_join_job`. There is one row per delivered record.
    """
    lagged_arrival_expr = f"{ARRIVAL_MS_EXPR} + pmod(log_partition, 2) * {2 * DAY}"
    job = _run(
        applications.json_join,
        read_table(spark, tables_dir, "json_log"),
        "json",
        lagged_arrival_expr,
    ).job
    return flatten_records(job.deliveries.read().drop("body_producer_id")).selectExpr(
        *_MANIFEST_COLUMNS,
        "seq AS record_offset",
        "pos",
        "payload",
        "total_records",
        "completed_ms",
    )


def request_to_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the requested batches, stream each topic's log through its join application, and classify each request.

    ``deliveries`` counts the deliveries for the request's manifest. The ``outcome`` is ``delivered`` if one contained
    exactly the request's records, ``wrong_records`` if none did, and ``undelivered`` if there were no deliveries.
    """
    requests_df = read_table(spark, tables_dir, "batch_requests")

    def compute_outcomes(
        app_factory: Callable[..., Application], wire: WireFormat
    ) -> DataFrame:
        locations = map(Output.scratch(spark, "sender").location_of, ("log", "rejects"))
        entries_df = sending.send_requests(
            requests_df, wire.name, wire, *locations
        ).read()
        job = _run(app_factory, entries_df, wire.name, "log_offset").job
        deliveries_df = job.deliveries.read()
        return sending.classify_request_outcomes(
            entries_df, deliveries_df if job.notices_only else headers(deliveries_df)
        )

    json_outcomes_df, protobuf_outcomes_df = run_concurrently(
        spark,
        partial(compute_outcomes, applications.json_join, JsonFormat()),
        partial(compute_outcomes, applications.protobuf_join, ProtobufFormat()),
    )
    valid_requests_df = validate_requests(requests_df)[0].select(
        "request_id", "topic", "producer_id", "record_count"
    )
    return valid_requests_df.join(
        json_outcomes_df.union(protobuf_outcomes_df), "request_id"
    )


def protobuf_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the Protobuf log through the join application and return its completion notices.

    The rule is the same as in the JSON application, but a notice contains only the manifest, for receivers that
    fetch the records themselves. ``last_offset`` is the offset of the record that completed the batch.
    """
    job = _run(
        applications.protobuf_join, read_table(spark, tables_dir, "proto_log"), "proto"
    ).job
    return job.deliveries.read().selectExpr(
        *_MANIFEST_COLUMNS,
        "last_seq AS last_offset",
        "body_producer_id",
        "total_records",
        "created_ms",
        "latency_ms",
    )


def json_consume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the JSON log through the consuming application and return its deliveries and warnings.

    There is one row for each session checked against a manifest: ``complete`` if it was delivered and
    deleted, otherwise ``incomplete``. A manifest with no session produces one ``no_data`` row.
    """
    job = _run(
        applications.json_consume, read_table(spark, tables_dir, "json_log"), "json_v1"
    ).job
    checks_df = headers(job.deliveries.read()).unionByName(
        job.warnings.read(), allowMissingColumns=True
    )
    return checks_df.selectExpr(
        *_MANIFEST_COLUMNS,
        "session_no",
        "status",
        "first_seq AS first_offset",
        "last_seq AS last_offset",
        "record_count",
        "total_records",
        "latency_ms",
    )


def consume_and_forward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the consuming application with an external receiver and return the records the receiver stored.

    This covers the full pipeline from raw log to downstream system. There is one row per record, with the
    manifest that delivered it, and no duplicates.
    """
    receiver = DirectoryReceiver(new_scratch_folder(spark, "receiver"))
    _run(
        applications.json_consume,
        read_table(spark, tables_dir, "json_log"),
        "json_v1",
        receiver=receiver,
    )
    return flatten_records(
        receiver.held(spark).withColumn("first_pos", expr("1L"))
    ).selectExpr(
        "producer_id",
        "manifest.manifest_seq AS manifest_offset",
        "manifest.total_records",
        "pos",
        "seq AS record_offset",
        "payload",
    )


def live_wall_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the JSON log through the join application on processing time and return its deliveries.

    All records in a micro-batch get the same timestamp, and manifests only see session state as of the end of
    a micro-batch. The result therefore depends on how the log is sliced and on when the job runs.
    """
    job = _run(
        applications.wall_clock_join, read_table(spark, tables_dir, "json_log"), "json"
    ).job
    return headers(job.deliveries.read()).selectExpr(
        *_MANIFEST_COLUMNS,
        "first_seq AS first_offset",
        "last_seq AS last_offset",
        "record_count",
        "total_records",
        "completed_ms",
        "latency_ms",
    )


def json_state_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the JSON application's state lookups and return the records of each result.

    A lookup returns its producer's latest session as of the lookup time, open or closed, unless it was
    past retention. Any other lookup returns an empty batch, represented as one row at position 0.
    """
    return _run_state_lookups(spark, tables_dir, "json_log", JsonFormat())


def protobuf_state_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Protobuf application's state lookups and return the records of each result.

    The lookup semantics are the same as in :func:`json_state_query_job`.
    """
    return _run_state_lookups(spark, tables_dir, "proto_log", ProtobufFormat())


def live_store_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all Protobuf lookups against the application's state store, halfway through the log and at its end.

    Each result is the producer's latest session in the store at that ``moment``, regardless of the lookup
    time. There is one row per record, and an empty batch is one row at position 0.
    """
    entries_df = read_table(spark, tables_dir, "proto_log").filter("topic = 'proto'")
    lookups_df = get_store_lookups(
        read_table(spark, tables_dir, "state_lookups"), "proto"
    )
    run = ReplayedRun.of(
        entries_df, ARRIVAL_MS_EXPR, "live-lookups", cuts=[LOG_MIDPOINT_MS]
    )
    snapshot_dfs = []
    for snapshot_name, _ in zip(("midway", "end"), run.replay, strict=True):
        run.resume(applications.protobuf_join)
        results_df = answer_from_store(
            run.checkpoint, lookups_df, Output((run.folder / snapshot_name).location)
        )
        snapshot_dfs.append(
            explode_lookup_results(results_df).select(
                lit(snapshot_name).alias("moment"), "*"
            )
        )
    return snapshot_dfs[0].union(snapshot_dfs[1])


def _run(
    app_factory: Callable[..., Application],
    entries_df: DataFrame,
    topic: str,
    order_expr: str = ARRIVAL_MS_EXPR,
    **options,
) -> Application:
    """Replay a topic ordered by ``order_expr``, starting a new application for each slice, and return the last one."""
    run = ReplayedRun.of(
        entries_df.filter(col("topic") == topic), order_expr, app_factory.__name__
    )
    for _ in run.replay:
        application = run.resume(app_factory, topic=topic, **options)
    return application


def _run_state_lookups(
    spark: SparkSession, tables_dir: str, log: str, wire: WireFormat
) -> DataFrame:
    """Run state lookups against ``log``, using the wire format's name as both the topic and the store name."""
    entries_df = read_table(spark, tables_dir, log).filter(col("topic") == wire.name)
    lookups_df = get_store_lookups(
        read_table(spark, tables_dir, "state_lookups"), wire.name
    )
    return explode_lookup_results(
        answer_lookups(
            entries_df, lookups_df, wire, Output.scratch(spark, "state-query")
        )
    )
