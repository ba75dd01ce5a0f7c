"""Producer jobs that write requests and outbox records to a keyed log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from waybill.operators import framing, routing
from waybill.operators.batches import with_records
from waybill.operators.consuming import consume_and_number
from waybill.operators.formats import RAW_COLUMNS, WireFormat, get_accepted_messages
from waybill.plans.concurrent import run_concurrently
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.staging import stage, stage_and_count
from waybill.settings import CONSUME_TIMING, Timing
from waybill.sources.folders import Folder
from waybill.sources.keyed_log import KeyedLog
from waybill.sources.output import Output
from waybill.sources.stepwise import StepTable


def send_requests(
    requests: DataFrame,
    topic: str,
    wire: WireFormat,
    log_location: str,
    rejects_location: str,
    partitions: int | None = None,
) -> KeyedLog:
    """Send one batch per request for ``topic`` that is not yet in the log; ``partitions`` applies to a new log.

    Appends are atomic and include a receipt for each request, so the job is idempotent: it can be interrupted
    at any point and rerun with the same or additional requests. It never reads log entries from earlier runs.
    """
    spark = requests.sparkSession
    log = KeyedLog(Folder(spark, log_location), partitions)
    rejects = StepTable(Folder(spark, rejects_location))
    receipts = log.receipts()
    if receipts is not None and not receipts.filter(col("topic") != topic).isEmpty():
        raise ValueError(f"{log_location} is the log of another topic than {topic!r}")

    valid_requests, invalid_requests = framing.validate_requests(
        requests.filter(col("topic") == topic)
    )
    (unsent_requests, unsent_count), _ = run_concurrently(
        spark,
        lambda: stage_and_count(
            valid_requests
            if receipts is None
            else valid_requests.join(receipts, "request_id", "left_anti")
        ),
        lambda: rejects.append(rejects.without_known(invalid_requests, ["request_id"])),
    )
    numbered_requests = framing.number_requests(unsent_requests, receipts, unsent_count)
    messages = framing.expand_requests(
        log.place(
            numbered_requests,
            framing.REQUEST_ORDER,
            unsent_count,
            framing.MESSAGES_PER_REQUEST,
        )
    )
    entries = to_log_entries(
        messages, wire, keep=["request_id", "kind", "log_partition", "log_offset"]
    )
    log.append_placed(
        entries, is_empty=not unsent_count, receipt_keys=["topic", "request_id"]
    )
    return log


def classify_request_outcomes(entries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each request by reconciling the producer's log ``entries`` with a join application's output.

    ``deliveries`` has one row per delivery or notification. ``outcome`` is ``undelivered`` if the request's manifest
    produced none, ``delivered`` if any of them covers exactly the request's records, and ``wrong_records`` otherwise.
    """
    data_offset_expr = "if(kind = 'data', log_offset, NULL)"
    request_offsets = entries.groupBy("request_id", "log_partition").agg(
        expr("max(log_offset) AS manifest_seq"),
        expr(f"min({data_offset_expr}) AS own_first"),
        expr(f"max({data_offset_expr}) AS own_last"),
    )
    outcome_expr = """CASE WHEN count(first_seq) = 0 THEN 'undelivered'
        WHEN any(first_seq = own_first AND last_seq = own_last) THEN 'delivered' ELSE 'wrong_records' END AS outcome"""
    return (
        request_offsets.join(deliveries, ["log_partition", "manifest_seq"], "left")
        .groupBy("request_id")
        .agg(expr("count(first_seq) AS deliveries"), expr(outcome_expr))
    )


def get_first_schema_id(
    schema_versions: DataFrame, topic: str, default: int = 1
) -> int:
    """Return the ID of the topic's first schema version, or ``default`` if it is not registered."""
    first_versions = schema_versions.filter(
        (col("topic") == topic) & (col("version_no") == 1)
    )
    return first_versions.agg(coalesce(F.min("schema_id"), lit(default))).first()[0]


def to_log_entries(
    messages: DataFrame, wire: WireFormat, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode outgoing messages as :class:`KeyedLog` entries. Requires ``topic`` and ``ts`` columns."""
    return wire.encode(messages).selectExpr(
        "producer_id",
        "seq",
        *keep,
        "topic",
        "ts AS log_ts",
        "ts AS arrived_at",
        "msg_key",
        "msg_value",
        "headers",
    )


def write_manifests(outbox: DataFrame, output: Output) -> DataFrame:
    """Write one manifest per outbox batch to ``manifests``, and invalid records to ``rejected``."""
    return output.write(
        "manifests", framing.build_batch_manifests(_validate_outbox(outbox, output))
    )


def write_framed_log(outbox: DataFrame, output: Output) -> DataFrame:
    """Write each batch's records followed by its manifest to ``framed``, and invalid records to ``rejected``."""
    return output.write(
        "framed",
        framing.frame_batches(_validate_outbox(outbox, output)),
        sorted_by=["producer_id", "seq"],
    )


def send_and_receive(
    outbox: DataFrame,
    formats: Sequence[WireFormat],
    output: Output,
    timing: Timing = CONSUME_TIMING,
) -> DataFrame:
    """Round-trip outbox records through one log per wire format and write the verified batches to ``delivered``.

    ``delivery_no`` numbers the deliveries within each ``wire_format`` and producer.
    """
    spark = outbox.sparkSession
    keys = ("wire_format", "producer_id")
    framed = write_framed_log(outbox, output)

    def send_and_decode(wire: WireFormat) -> DataFrame:
        log = KeyedLog(Folder(spark, output.location_of(f"{wire.name}_log")))
        log.append(to_log_entries(framed.withColumn("topic", lit(wire.name)), wire))
        return get_accepted_messages(
            wire.decode(log.read().select(*RAW_COLUMNS))
        ).withColumnRenamed("topic", "wire_format")

    decoded_logs = run_concurrently(
        spark, *(partial(send_and_decode, wire) for wire in formats)
    )
    messages = stage(routing.by_send_time(reduce(DataFrame.unionByName, decoded_logs)))
    complete_batches, numbered_records = consume_and_number(messages, timing, keys=keys)
    deliveries = (
        build_ordered_groups(complete_batches, keys, ("manifest_seq", "start_ms"))
        .forward(delivery_no=running_sum("1"))
        .rows
    )
    return output.write("delivered", with_records(deliveries, numbered_records, keys))


def _validate_outbox(outbox: DataFrame, output: Output) -> DataFrame:
    valid_records, invalid_records = framing.validate_outbox(outbox)
    output.write("rejected", invalid_records)
    return valid_records
