"""Read one topic of a raw log into a streaming job."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from waybill.operators.formats import (
    IS_REJECTED,
    MESSAGE_FIELDS,
    RAW_COLUMNS,
    WireFormat,
    deduplicate_entries,
    fail_on_rejects,
)
from waybill.operators.routing import PARTITION_PRODUCER_KEY, with_wall_clock
from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import stage, staging_scope
from waybill.sources.stepwise import StepTable
from waybill.streaming.consuming import ConsumeJob
from waybill.streaming.job import StagedMicroBatch, StreamJob
from waybill.streaming.joining import JoinJob

OnError = Literal["fail", "quarantine"]

_ENTRY_KEYS = ["log_partition", "seq"]


class TopicReader(StreamJob):
    """Deduplicate and decode a topic's entries, then pass them to a job keyed by partition and producer.

    Messages are timestamped with their arrival time, or with processing time if ``wall_clock`` is set.

    Attributes:
        quarantine: Invalid entries with their rejection reason. Unused if ``on_error`` is ``"fail"``.
    """

    def __init__(
        self,
        job: JoinJob | ConsumeJob,
        topic: str,
        wire: WireFormat,
        on_error: OnError,
        wall_clock: bool = False,
    ) -> None:
        if on_error not in ("fail", "quarantine"):
            raise ValueError(
                f"on_error must be 'fail' or 'quarantine', not {on_error!r}"
            )
        super().__init__(job.spark, job.output.location, job.checkpoint.location)
        self.job = job
        self.topic = topic
        self.wire = wire
        self.on_error = on_error
        self.wall_clock = wall_clock
        self.quarantine = StepTable(self.output / "quarantine")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        entries = stream.filter(col("topic") == self.topic).withColumn(
            "ts_ms", unix_millis("arrived_at")
        )
        return (
            with_wall_clock(entries) if self.wall_clock else entries
        ).writeStream.foreachBatch(self._run_step)

    def _run_step(self, entries: DataFrame, batch_id: int) -> None:
        with staging_scope():
            staged, metrics = StagedMicroBatch.stage(
                self._decode(entries),
                self.spark,
                rejects=count("rejected"),
                first_arrival_ms=F.min("arrived_ms"),
            )
            new_entries = self._without_earlier_entries(
                staged.messages, metrics["first_arrival_ms"], batch_id
            )
            valid_batch = replace(
                staged, messages=new_entries.filter("rejected IS NULL").drop("rejected")
            )
            actions = [partial(self.job.take, batch_id, valid_batch)]
            if metrics["rejects"]:
                rejects = new_entries.filter("rejected IS NOT NULL").select(
                    "rejected.*"
                )
                actions.append(partial(self.quarantine.write, batch_id, rejects))
            run_concurrently(self.spark, *actions)

    def _decode(self, entries: DataFrame) -> DataFrame:
        """Deduplicate, then decode. Deduplication shuffles by offset, which also rebalances skewed partitions."""
        decoded = self.wire.decode(deduplicate_entries(entries))
        validated = fail_on_rejects(decoded) if self.on_error == "fail" else decoded
        return validated.selectExpr(
            *PARTITION_PRODUCER_KEY,
            "log_offset AS seq",
            "ts_ms",
            "unix_millis(arrived_at) AS arrived_ms",
            *MESSAGE_FIELDS,
            f"if({IS_REJECTED}, struct({', '.join(RAW_COLUMNS)}, status AS reason), NULL) AS rejected",
        )

    def _without_earlier_entries(
        self, decoded: DataFrame, first_arrival_ms: int | None, batch_id: int
    ) -> DataFrame:
        """Drop duplicates of entries read in earlier micro-batches.

        A duplicate has the same arrival time as the original, so only entries at or before their partition's previous
        high-water mark are checked. The check reuses the job's existing state, and most micro-batches skip it.
        """
        if first_arrival_ms is None or first_arrival_ms > self.job.clock.newest(
            before=batch_id
        ):
            return decoded
        seen_keys = self.job.store.messages(before=batch_id).select(*_ENTRY_KEYS)
        if reject_batch_ids := self.quarantine.steps(before=batch_id):
            rejects = self.quarantine.read(reject_batch_ids).filter(
                f"arrived_at >= timestamp_millis({first_arrival_ms})"
            )
            seen_keys = seen_keys.unionByName(
                rejects.selectExpr("log_partition", "log_offset AS seq")
            )
        timed_df = self.job.clock.with_newest(decoded, before=batch_id)
        unseen_entries = stage(
            timed_df.filter("arrived_ms <= newest_ms").join(
                seen_keys, _ENTRY_KEYS, "left_anti"
            )
        )
        return (
            timed_df.filter("arrived_ms > newest_ms")
            .unionByName(unseen_entries)
            .drop("newest_ms")
        )
