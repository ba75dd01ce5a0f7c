"""Streaming eager join on send time, with a grace period for out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import DataStreamWriter

from waybill.operators import routing
from waybill.operators.batches import stage_batches, with_records
from waybill.operators.disorder import stream_times, with_stream_time
from waybill.operators.grace import number_in_snapshots, compute_arrival_snapshots
from waybill.operators.matching import find_final_matches
from waybill.operators.routing import PARTITION_PRODUCER_KEY
from waybill.operators.sessions import SUMMARY_COLUMNS
from waybill.plans.concurrent import run_concurrently
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage, stage_and_count, staging_scope
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.stepwise import StepTable
from waybill.streaming.job import StagedMicroBatch, StreamJob
from waybill.streaming.store import STORED_RECORD_COLUMNS

_KEYS = list(PARTITION_PRODUCER_KEY)


class GraceJoinJob(StreamJob):
    """Deliver batches by send time, accepting late records that arrive within the grace period.

    Each partition is read in offset order and tracks its own stream time, so results do not depend on
    micro-batch boundaries or on the progress of other partitions.

    Attributes:
        deliveries: Each delivery with its manifest, its records and ``snapshot_seq``, the record that completed it.
        dropped: Records that arrived after the grace period.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.timing = timing
        self.deliveries = StepTable(self.output / "deliveries")
        self.dropped = StepTable(self.output / "dropped")
        self._times = StepTable(self.checkpoint / "stream_times")
        self._sessions = StepTable(self.checkpoint / "sessions")
        self._journal = StepTable(self.checkpoint / "journal")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return routing.filter_keyed_messages(stream).writeStream.foreachBatch(
            self._run_step
        )

    def _run_step(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            staged, _ = StagedMicroBatch.stage(batch_df, self.spark)
            prev_times = self._times.latest(before=batch_id)
            timed_df = stage(
                with_stream_time(
                    staged.messages,
                    prev_times,
                    staged.size,
                    "if(kind = 'manifest', NULL, ts_ms)",
                )
            )
            records = routing.select_data_records(timed_df)
            prev_sessions = self._sessions.latest(before=batch_id)
            self._times.supersede(batch_id, stream_times(records, prev_times))
            snapshots, sessions = compute_arrival_snapshots(
                records, self.timing, _KEYS, prev_sessions, staged.size
            )

            new_df = stage(
                timed_df.join(snapshots, [*_KEYS, "seq"], "left").withColumn(
                    "step_no", expr(f"{batch_id}L")
                )
            )
            is_dropped = expr("kind = 'data' AND anchor_ms IS NULL")
            messages = new_df.filter(~is_dropped)
            if (prev_messages := self._journal.latest(before=batch_id)) is not None:
                messages = messages.unionByName(prev_messages)
            run_concurrently(
                self.spark,
                lambda: self.deliveries.write(
                    batch_id, self._new_deliveries(batch_id, messages)
                ),
                lambda: self.dropped.write(
                    batch_id, new_df.filter(is_dropped).select(*records.columns)
                ),
                lambda: self._keep(batch_id, sessions, messages),
            )

    def _new_deliveries(self, batch_id: int, messages: DataFrame) -> DataFrame:
        records = routing.select_data_records(messages)
        window_ms = self.timing.window_ms
        snapshots = records.selectExpr(
            *_KEYS,
            "seq AS snapshot_seq",
            "from_ms",
            *SUMMARY_COLUMNS,
            "stream_time_ms",
            "step_no",
        )
        manifests = routing.select_manifests(
            messages,
            [*_KEYS, "stream_time_ms AS read_ms", "step_no AS manifest_step_no"],
        )
        earlier_side_age = "if(manifest_seq > snapshot_seq, read_ms - end_ms, stream_time_ms - manifest_ms)"
        matches, size = stage_batches(
            find_final_matches(snapshots, manifests, window_ms, _KEYS)
            .filter(
                f"{batch_id} IN (step_no, manifest_step_no) AND {earlier_side_age} <= {window_ms}"
            )
            .drop("stream_time_ms", "read_ms", "step_no", "manifest_step_no")
        )
        numbered = number_in_snapshots(
            records, matches, self.timing.gap_ms, _KEYS, size
        )
        return with_records(
            matches.drop("from_ms"),
            numbered,
            _KEYS,
            STORED_RECORD_COLUMNS,
            ["snapshot_seq"],
        )

    def _keep(self, batch_id: int, sessions: DataFrame, messages: DataFrame) -> None:
        """Retain the sessions that can still merge and the messages that can still be part of a delivery."""
        partition_times = broadcast(
            self._times.read([batch_id]).withColumnRenamed("stream_time_ms", "now_ms")
        )

        def filter_unexpired(df: DataFrame, time_col: str, ttl_ms: int) -> DataFrame:
            return df.join(partition_times, "log_partition", "left").filter(
                f"(now_ms - {time_col} < {ttl_ms}) IS NOT FALSE"
            )

        retention_ms = self.timing.retention_ms
        match_ttl_ms = self.timing.window_ms + 1
        self._sessions.supersede(
            batch_id, filter_unexpired(sessions, "end_ms", retention_ms).drop("now_ms")
        )
        records = messages.filter("kind = 'data'")
        active_records = filter_unexpired(
            records, "end_ms", max(retention_ms, match_ttl_ms)
        )
        cutoffs, key_count = stage_and_count(
            active_records.groupBy(*_KEYS).agg(F.min("from_ms").alias("needed_ms"))
        )
        retained = join_skew_aware(
            records, cutoffs, _KEYS, "seq", details_size=key_count
        ).filter("anchor_ms >= needed_ms")
        pending_manifests = filter_unexpired(
            messages.filter("kind = 'manifest'"), "ts_ms", match_ttl_ms
        )
        self._journal.supersede(
            batch_id,
            retained.drop("needed_ms").unionByName(pending_manifests.drop("now_ms")),
        )
