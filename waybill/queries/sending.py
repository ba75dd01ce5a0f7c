"""Sender queries that frame batches and append them to keyed logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from waybill.jobs import sending
from waybill.operators import framing
from waybill.operators.batches import flatten_records
from waybill.operators.formats import JsonFormat, ProtobufFormat, WireFormat
from waybill.operators.routing import PRODUCER_KEY
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.staging import new_scratch_folder
from waybill.queries.wire import VALUE_HEX_EXPR
from waybill.sources.keyed_log import MESSAGE_ID_COLUMNS, KeyedLog
from waybill.sources.output import Output
from waybill.sources.tables import read_table


def produce_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the requested JSON batches and return each log entry with its decoded value.

    A request for n records produces n data entries and a manifest, keyed by producer. ``seq`` numbers
    each producer's entries in request order.
    """
    wire = JsonFormat()
    decoded = wire.decode(
        _send_batch_requests(spark, tables_dir, "json", wire)
    ).withColumn("value_json", expr("string(msg_value)"))
    return decoded.select(
        *MESSAGE_ID_COLUMNS,
        "request_id",
        "type_name",
        "value_json",
        "payload",
        "total_records",
        "created_ms",
    )


def resume_sender_with_new_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the JSON sender on the first two weeks of requests, then twice on all requests, and return the log entries.

    The log is the only state shared between runs. Each run sends only new requests, resuming from each producer's
    last ``seq`` and each partition's last offset. ``run_no`` identifies the run that wrote an entry; the third run
    writes no entries.
    """
    output = Output.scratch(spark, "sender")
    wire = JsonFormat()
    requests = read_table(spark, tables_dir, "batch_requests")
    initial_requests = requests.filter(
        "requested_at < TIMESTAMP '2025-03-18 00:00:00Z'"
    )
    entries_by_append = {}
    for run_no, run_requests in enumerate(
        (initial_requests, requests, requests), start=1
    ):
        log = sending.send_requests(
            run_requests,
            "json",
            wire,
            output.location_of("log"),
            output.location_of("rejects"),
            12,
        )
        for append_id in set(log.appends()) - set(entries_by_append):
            entries_by_append[append_id] = log.read([append_id]).withColumn(
                "run_no", lit(run_no)
            )
    return wire.decode(
        reduce(DataFrame.unionByName, entries_by_append.values())
    ).selectExpr(
        *MESSAGE_ID_COLUMNS,
        "request_id",
        "run_no",
        "kind",
        "payload",
        "total_records",
        "created_ms",
        "log_partition AS out_partition",
        "log_offset AS out_offset",
    )


def produce_protobuf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the requested Protobuf batches using the standard framing.

    Entries are generated as in :func:`produce_json_job` and returned with hex-encoded values.
    """
    return _send_batch_requests(
        spark, tables_dir, "proto", ProtobufFormat()
    ).selectExpr(*MESSAGE_ID_COLUMNS, "request_id", "kind", VALUE_HEX_EXPR)


def produce_protobuf_v2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the batches requested for the ``proto_v2`` topic using the second schema registry's framing.

    Messages use the schema ID of the topic's first registered schema version.
    """
    wire = ProtobufFormat(
        sending.get_first_schema_id(
            read_table(spark, tables_dir, "schema_versions"), "proto_v2"
        )
    )
    return _send_batch_requests(spark, tables_dir, "proto_v2", wire).selectExpr(
        *MESSAGE_ID_COLUMNS, "request_id", "kind", VALUE_HEX_EXPR
    )


def expand_batch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand the valid batch requests for all topics into typed, unencoded messages.

    This is a dry run: it shows how much the senders would write without writing a log.
    """
    valid_requests, _ = framing.validate_requests(
        read_table(spark, tables_dir, "batch_requests")
    )
    return framing.expand_requests(framing.number_requests(valid_requests)).select(
        "topic",
        *MESSAGE_ID_COLUMNS,
        "request_id",
        "kind",
        "payload",
        "total_records",
        "created_ms",
    )


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one manifest per batch of outbox records.

    Each manifest holds the batch's record count and the timestamp of its latest record. Records missing
    a producer ID or batch ID are quarantined with a rejection reason.
    """
    return sending.write_manifests(
        read_table(spark, tables_dir, "outbox_records"),
        Output.scratch(spark, "manifests"),
    )


def frame_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the outbox records to one keyed log, with each batch's records in order followed by its manifest.

    A producer's batches never interleave, so a receiver can verify them by record count.
    """
    framed = sending.write_framed_log(
        read_table(spark, tables_dir, "outbox_records"), Output.scratch(spark, "framed")
    )
    return framed.select(
        *MESSAGE_ID_COLUMNS,
        "batch_id",
        "kind",
        "record_id",
        "payload",
        "total_records",
        "created_ms",
    )


def outbox_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the outbox records in both wire formats and return the records that the receiver delivers.

    This is an end-to-end check of the sender and receiver: each batch must arrive as a single delivery,
    in send order. Returns one row per format and delivered record.
    """
    outbox = read_table(spark, tables_dir, "outbox_records")
    deliveries = sending.send_and_receive(
        outbox, [JsonFormat(), ProtobufFormat()], Output.scratch(spark, "round-trip")
    )
    return flatten_records(deliveries).select(
        "wire_format", *PRODUCER_KEY, "delivery_no", "pos", "total_records", "payload"
    )


def sink_keyed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the keyed messages to a new log and return each message's partition and offset.

    A producer always maps to the same partition, and each partition's offsets are contiguous.
    ``key_pos`` ranks a producer's entries by offset to show that per-key ordering is preserved.
    """
    log = KeyedLog(new_scratch_folder(spark, "keyed-log"))
    log.append(
        read_table(spark, tables_dir, "message_log").filter("producer_id IS NOT NULL")
    )
    ranked = (
        build_ordered_groups(log.read(), PRODUCER_KEY, ["log_offset"])
        .forward(key_pos=running_sum("1"))
        .rows
    )
    return ranked.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "kind",
        "log_partition AS out_partition",
        "log_offset AS out_offset",
        "key_pos",
    )


def _send_batch_requests(
    spark: SparkSession, tables_dir: str, topic: str, wire: WireFormat
) -> DataFrame:
    output = Output.scratch(spark, "sender")
    requests = read_table(spark, tables_dir, "batch_requests")
    return sending.send_requests(
        requests, topic, wire, output.location_of("log"), output.location_of("rejects")
    ).read()
