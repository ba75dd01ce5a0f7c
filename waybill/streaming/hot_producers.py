"""Detect hot producers (heavy hitters) in a stream, using memory independent of the number of producers."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from waybill.plans.staging import stage, staging_scope
from waybill.sources.stepwise import StepTable
from waybill.streaming.job import StreamJob

# The error of a frequent-items sketch that tracks k items is less than this factor * total rows / k.
_SKETCH_ERROR_FACTOR = 3.5


class HotProducersJob(StreamJob):
    """Report every producer with at least ``share`` of all messages.

    Estimates are accurate to ``error`` times the total message count, and no producer below ``share - 2 * error``
    is reported. Each task builds a partial sketch; Spark's state holds only the merged sketch and a count.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        share: float = 0.01,
        error: float = 0.0005,
    ) -> None:
        if not 0 < 2 * error < share:
            raise ValueError("error must be positive and less than half of share")
        super().__init__(spark, output, checkpoint)
        self.share = share
        self.error = error
        self._reports = StepTable(self.output / "hot_producers")

    def report(self) -> DataFrame | None:
        """Return the latest report, or None if none has been written."""
        return self._reports.latest()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        max_items_tracked = ceil(_SKETCH_ERROR_FACTOR / self.error)
        top_k = min(max_items_tracked, ceil(1 / (self.share - 2 * self.error)))
        summary = stream.filter("producer_id IS NOT NULL").agg(
            expr(f"approx_top_k(producer_id, {top_k}, {max_items_tracked}) AS busiest"),
            expr("count(*) AS total_messages"),
        )
        return summary.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, summary: DataFrame, batch_id: int) -> None:
        hot_producers = summary.selectExpr(
            "inline(busiest) AS (producer_id, est_messages)", "total_messages"
        ).filter(
            col("est_messages") >= col("total_messages") * (self.share - self.error)
        )
        # Staging forces the aggregation to run and commit its state, even if the report was already written.
        with staging_scope():
            self._reports.write(batch_id, stage(hot_producers, self.spark))
        self._reports.discard(before=batch_id - 1)
