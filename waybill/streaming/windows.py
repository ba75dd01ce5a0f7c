"""Sessionization and the final notice join on Spark's state store, for consumers that need counts but no records.

The results are streaming DataFrames that can be written to any sink. They maintain no tables of their own,
so a micro-batch costs much less than in :mod:`waybill.streaming.joining`, and they accept out-of-order
records up to the watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, session_window, window_time
from pyspark.sql.streaming import DataStreamWriter

from waybill.operators import routing
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import SUMMARY_COLUMNS, record_summary_aggs
from waybill.settings import DAY, JOIN_TIMING, Timing
from waybill.streaming.job import StreamJob

# Spark's watermark starts at the Unix epoch and drops older records, so event time is shifted forward
# by 2,000 years. The offset appears in the query's progress reports but not in its output.
_EVENT_TIME_EXPR = f"timestamp_millis(ts_ms + {730_485 * DAY})"


def closed_session_counts(
    messages: DataFrame, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Emit each session's summary once the latest event time is more than the gap plus grace period past its end."""
    return _aggregate_session_windows(messages, timing).select(
        *PRODUCER_KEY, *SUMMARY_COLUMNS
    )


def final_notices(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Join each closed session's summary to every matching manifest. Watermarks evict state on both sides."""
    bucket_ms = 2 * timing.window_ms
    closed_sessions = _aggregate_session_windows(messages, timing).select(
        *PRODUCER_KEY,
        *SUMMARY_COLUMNS,
        window_time("session_window").alias("closes_at"),
    )
    first_bucket, last_bucket = (
        f"floor((manifest_ms {sign} {timing.window_ms}) / {bucket_ms})" for sign in "-+"
    )
    manifests = routing.select_manifests(
        messages, ["producer_id AS declared_by", f"{_EVENT_TIME_EXPR} AS declared_at"]
    )
    bucketed_manifests = manifests.withWatermark(
        "declared_at", _get_watermark_delay(timing)
    ).withColumn("bucket", expr(f"explode(sequence({first_bucket}, {last_bucket}))"))
    # The event-time range condition is a looser form of the preceding predicate. Spark needs it for state eviction.
    join_interval = f"INTERVAL {timing.window_ms + timing.gap_ms} MILLISECONDS"
    join_condition = expr(
        f"""producer_id = declared_by AND record_count = total_records AND floor(end_ms / {bucket_ms}) = bucket
        AND abs(manifest_ms - end_ms) <= {timing.window_ms}
        AND declared_at >= closes_at - {join_interval} AND declared_at <= closes_at + {join_interval}"""
    )
    return closed_sessions.join(bucketed_manifests, join_condition).drop(
        "closes_at", "declared_by", "declared_at", "bucket"
    )


class WindowedJob(StreamJob):
    """Append one of this module's streaming results to a Parquet table with exactly-once semantics."""

    settings = {
        # Close sessions in the micro-batch after the watermark advances, even if there is no new input.
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        # Merge sessions within each partition first, so a high-volume producer sends few rows to the state store.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        result: Callable[[DataFrame, Timing], DataFrame],
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.result = result
        self.timing = timing

    def written(self) -> DataFrame:
        """Read all rows written to the output table so far."""
        return self.spark.read.parquet(self.output.location)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.result(stream_df, self.timing)
            .writeStream.format("parquet")
            .option("path", self.output.location)
        )


def _aggregate_session_windows(messages: DataFrame, timing: Timing) -> DataFrame:
    return (
        routing.select_data_records(messages)
        .withColumn("recorded_at", expr(_EVENT_TIME_EXPR))
        .withWatermark("recorded_at", _get_watermark_delay(timing))
        .groupBy(
            *PRODUCER_KEY,
            session_window("recorded_at", f"{timing.gap_ms} milliseconds"),
        )
        .agg(*record_summary_aggs())
    )


def _get_watermark_delay(timing: Timing) -> str:
    """Return the watermark delay: grace period plus lag plus 1 ms.

    The extra millisecond is needed because Spark closes a window that ends at the watermark,
    whereas a session must still be open at the exact end of its grace period.
    """
    return f"{timing.grace_ms + timing.lag_ms + 1} milliseconds"
