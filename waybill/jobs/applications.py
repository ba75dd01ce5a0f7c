"""Streaming applications that turn raw log entries into verified batches.

Each factory function takes the raw ``log``, an ``output`` directory for its tables and a ``checkpoint``
directory for recovery. Additional ``options`` are passed to :class:`Application`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.formats import JsonFormat, ProtobufFormat, WireFormat
from waybill.operators.routing import PARTITION_PRODUCER_KEY
from waybill.settings import CONSUME_TIMING, JOIN_TIMING, Timing
from waybill.sources.tables import stream_log
from waybill.streaming.consuming import ConsumeJob
from waybill.streaming.delivery import Receiver, RetryPolicy, forward_deliveries
from waybill.streaming.joining import JoinJob
from waybill.streaming.raw_log import OnError, TopicReader

# A landing directory for raw log files, or a streaming DataFrame with the raw log schema (e.g. from Kafka).
RawLog = str | DataFrame


class Application:
    """A streaming job bound to its source. Its tables and session store can be queried while it runs.

    Args:
        on_error: Whether an invalid entry fails the application or is written to :attr:`quarantine`.
        receiver: An external system to call with each delivery, after it has been written.
        retries: Retry policy for failed receiver calls.
        wall_clock: Timestamp messages with processing time instead of arrival time.
    """

    def __init__(
        self,
        job: JoinJob | ConsumeJob,
        log: RawLog,
        topic: str,
        wire: WireFormat,
        on_error: OnError = "fail",
        receiver: Receiver | None = None,
        retries: RetryPolicy = RetryPolicy(),
        wall_clock: bool = False,
    ) -> None:
        self.job = job
        self._entries = (
            log if isinstance(log, DataFrame) else stream_log(job.spark, log)
        )
        self._reader = TopicReader(job, topic, wire, on_error, wall_clock)
        self.quarantine = self._reader.quarantine
        self.receipts = (
            None if receiver is None else forward_deliveries(job, receiver, retries)
        )

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the streaming query, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        return self._reader.start(self._entries, **trigger_options)

    def catch_up(self) -> None:
        """Process the entries that have arrived since the last run, then stop."""
        self._reader.catch_up(self._entries)


def json_join(
    spark: SparkSession,
    log: RawLog,
    output: str,
    checkpoint: str,
    timing: Timing = JOIN_TIMING,
    topic: str = "json",
    wire: WireFormat = JsonFormat(),
    **options,
) -> Application:
    """Deliver each batch with its records as soon as its session reaches a manifest's record count."""
    job = JoinJob(spark, output, checkpoint, timing, PARTITION_PRODUCER_KEY)
    return Application(job, log, topic, wire, **options)


def protobuf_join(
    spark: SparkSession,
    log: RawLog,
    output: str,
    checkpoint: str,
    timing: Timing = JOIN_TIMING,
    topic: str = "proto",
    wire: WireFormat = ProtobufFormat(),
    **options,
) -> Application:
    """Emit a manifest-only notification as soon as a session reaches a manifest's record count."""
    job = JoinJob(
        spark, output, checkpoint, timing, PARTITION_PRODUCER_KEY, notices_only=True
    )
    return Application(job, log, topic, wire, **options)


def json_consume(
    spark: SparkSession,
    log: RawLog,
    output: str,
    checkpoint: str,
    timing: Timing = CONSUME_TIMING,
    topic: str = "json_v1",
    wire: WireFormat = JsonFormat(),
    **options,
) -> Application:
    """Deliver each batch once and delete its session; warn about manifests with no complete session."""
    job = ConsumeJob(spark, output, checkpoint, timing, PARTITION_PRODUCER_KEY)
    return Application(job, log, topic, wire, **options)


def wall_clock_join(
    spark: SparkSession,
    log: RawLog,
    output: str,
    checkpoint: str,
    timing: Timing = JOIN_TIMING,
    topic: str = "json",
    wire: WireFormat = JsonFormat(),
    **options,
) -> Application:
    """Deliver batches using processing time, for logs with unreliable timestamps.

    Records are timestamped when read, and session updates are coalesced before being joined with
    manifests. The output depends on when the job runs, so a replay does not reproduce it.
    """
    zero_lag_timing = replace(timing, lag_ms=0, shared_clock=True)
    job = JoinJob(
        spark,
        output,
        checkpoint,
        zero_lag_timing,
        PARTITION_PRODUCER_KEY,
        coalesce_updates=True,
    )
    return Application(job, log, topic, wire, wall_clock=True, **options)
