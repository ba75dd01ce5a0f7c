"""Producer-side framing: convert outbox and request tables into data records and manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, when

from waybill.operators.routing import PRODUCER_KEY
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.ranges import explode_range
from waybill.plans.skew import find_hot_keys, join_salted
from waybill.plans.staging import stage_and_measure

OUTBOX_BATCH_KEY = ("producer_id", "batch_id")
_SEQUENCE_KEY = ["topic", *PRODUCER_KEY]

# The order in which requests are sent, and the number of messages each one expands to.
REQUEST_ORDER = ("requested_ms", "request_id")
MESSAGES_PER_REQUEST = "greatest(record_count, 0) + 1L"

# Sentinel for a null line number; sorts after every 32-bit line number in a batch.
_UNNUMBERED_LINE = 2**31


def validate_required_columns(
    df: DataFrame, id_column: str, required_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows, each deduplicated by ``id_column``. A reject's ``reason`` names a null column."""
    reason = coalesce(
        *(when(isnull(name), f"null_{name}") for name in required_columns)
    )
    valid = df.dropna(subset=list(required_columns))
    rejected = df.withColumn("reason", reason).filter("reason IS NOT NULL")
    return valid.dropDuplicates([id_column]), rejected.dropDuplicates([id_column])


def validate_outbox(outbox: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split outbox records into valid and rejected rows, requiring ``producer_id`` and ``batch_id``."""
    return validate_required_columns(outbox, "record_id", OUTBOX_BATCH_KEY)


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid and rejected rows, requiring ``producer_id`` and ``record_count``."""
    return validate_required_columns(
        requests, "request_id", ("producer_id", "record_count")
    )


def build_batch_manifests(outbox: DataFrame) -> DataFrame:
    """Build one manifest per batch, using the batch's latest ``written_at`` as its creation time."""
    return outbox.groupBy(*OUTBOX_BATCH_KEY).agg(
        expr("int(count(*)) AS total_records"),
        expr("unix_millis(max(written_at)) AS created_ms"),
    )


def frame_batches(outbox: DataFrame) -> DataFrame:
    """Build a keyed log of each producer's batches, oldest first, each as ordered records followed by a manifest.

    ``seq`` numbers a producer's messages from 1 and ``ts`` is the batch timestamp. The payload may be of
    any type. Batch offsets are derived from record counts alone, so records are only sorted within a batch.
    """
    manifests, metrics = stage_and_measure(
        build_batch_manifests(outbox),
        batches=count("*"),
        records=expr("coalesce(sum(total_records), 0)"),
        largest=expr("coalesce(max(total_records), 0)"),
    )
    manifest_messages = (
        build_ordered_groups(
            manifests, PRODUCER_KEY, ("created_ms", "batch_id"), metrics["batches"]
        )
        .forward(seq=running_sum("total_records + 1L"))
        .rows.selectExpr(
            "*", "timestamp_millis(created_ms) AS ts", "'manifest' AS kind"
        )
    )

    records = outbox.selectExpr(
        *OUTBOX_BATCH_KEY,
        f"coalesce(line_no, {_UNNUMBERED_LINE}) AS _line",
        "record_id",
        "payload",
    )
    per_batch = build_ordered_groups(
        records,
        OUTBOX_BATCH_KEY,
        ("_line", "record_id"),
        metrics["records"],
        largest=metrics["largest"],
    )
    hot_keys = (
        find_hot_keys(manifests, OUTBOX_BATCH_KEY, metrics["records"], "total_records")
        if per_batch.has_cuts
        else None
    )
    batch_offsets = manifest_messages.selectExpr(
        *OUTBOX_BATCH_KEY, "ts", "seq - total_records - 1 AS _before"
    )
    with_offsets = join_salted(
        per_batch.forward(_pos=running_sum("1")).rows,
        batch_offsets,
        OUTBOX_BATCH_KEY,
        hot_keys,
        salt="record_id",
    )
    data_messages = with_offsets.selectExpr(
        *OUTBOX_BATCH_KEY,
        "_before + _pos AS seq",
        "ts",
        "'data' AS kind",
        "record_id",
        "payload",
    )
    return data_messages.unionByName(
        manifest_messages, allowMissingColumns=True
    ).withColumn("body_producer_id", col("producer_id"))


def number_requests(
    requests: DataFrame, already_sent: DataFrame | None = None, size: int | None = None
) -> DataFrame:
    """Add ``manifest_seq``: the position of each request's last message in its producer's sequence.

    Each topic has its own sequences, which continue after the messages in ``already_sent``.
    Numbering is done before the requests are expanded, so its cost does not depend on their sizes.
    """
    timeline = requests.selectExpr(
        "*",
        "unix_millis(requested_at) AS requested_ms",
        f"{MESSAGES_PER_REQUEST} AS _size",
    )
    if already_sent is not None:
        # Seed the running sum with each producer's last sent seq. The seed row has a null time, so it sorts first.
        seed_rows = already_sent.groupBy(*_SEQUENCE_KEY).agg(
            F.max("seq").alias("_size")
        )
        timeline = timeline.unionByName(seed_rows, allowMissingColumns=True)
    numbered = (
        build_ordered_groups(timeline, _SEQUENCE_KEY, REQUEST_ORDER, size)
        .forward(manifest_seq=running_sum("_size"))
        .rows
    )
    return numbered.filter("request_id IS NOT NULL").drop("_size")


def expand_requests(numbered: DataFrame) -> DataFrame:
    """Expand each request into records, starting at ``Data 0``, and a manifest declaring the requested count as is.

    If requests include their manifest's ``log_partition`` and ``log_offset``, each message also gets a partition
    and offset. The messages are then generated in whole log segments and need no shuffle.
    """
    record_count = "greatest(record_count, 0)"
    is_data = f"_index < {record_count}"
    offset = f"log_offset - {record_count} + _index"
    position_exprs, segment_exprs = [], []
    if "log_offset" in numbered.columns:
        position_exprs = ["log_partition", f"{offset} AS log_offset"]
        segment_exprs = ["log_partition", offset]
    return explode_range(
        numbered, "_index", "0", record_count, spread=True, spread_by=segment_exprs
    ).selectExpr(
        *position_exprs,
        "topic",
        "producer_id",
        f"manifest_seq - {record_count} + _index AS seq",
        "request_id",
        "timestamp_millis(requested_ms) AS ts",
        f"if({is_data}, 'data', 'manifest') AS kind",
        "producer_id AS body_producer_id",
        f"if({is_data}, concat('Data ', _index), NULL) AS payload",
        f"if({is_data}, NULL, record_count) AS total_records",
        f"if({is_data}, NULL, requested_ms) AS created_ms",
    )
