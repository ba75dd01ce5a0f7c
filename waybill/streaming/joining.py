"""Streaming joins between manifests and sessions, regardless of which arrives first."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from waybill.functions.clock import latency
from waybill.operators import routing
from waybill.operators.batches import with_shared_records
from waybill.operators.lookups import join_sessions_as_of
from waybill.operators.matching import (
    find_eager_matches,
    find_final_matches,
    build_snapshot_pairs,
    to_snapshot_summaries,
)
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import (
    LOG_PARTITION_AGG,
    number_selected_records,
    number_records,
    sessions,
)
from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import stage, staging_scope
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.stepwise import StepTable
from waybill.streaming.clock import CLOCK_TIME_COLUMNS
from waybill.streaming.job import ClockedJob, MicroBatch
from waybill.streaming.store import STORED_RECORD_COLUMNS, StoreContents, SessionStore

BACKFILL_STEP = -1


class JoinJob(ClockedJob):
    """Deliver a batch as soon as its session reaches a manifest's record count.

    Attributes:
        deliveries: Each delivery with its manifest, its ``latency_ms`` and, unless ``notices_only``
            is set, its records.
        store: The sessions that end within the retention period before their partition's latest record.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
        keys: Sequence[str] = PRODUCER_KEY,
        notices_only: bool = False,
        coalesce_updates: bool = False,
    ) -> None:
        """If ``coalesce_updates`` is set, manifests only match each session's last snapshot in a micro-batch."""
        super().__init__(spark, output, checkpoint, timing)
        self.keys = tuple(keys)
        self.notices_only = notices_only
        self.coalesce_updates = coalesce_updates
        self.store = SessionStore(self.checkpoint, keys)
        self._is_retained = (
            f"records_ms - end_ms < {max(timing.retention_ms, timing.window_ms + 1)}"
        )
        self.deliveries = StepTable(
            self.output / ("notices" if notices_only else "deliveries")
        )

    def process(self, micro_batch: MicroBatch) -> None:
        state = self.store.grown(micro_batch, self.timing.gap_ms)
        run_concurrently(
            self.spark,
            lambda: self._deliver(
                micro_batch.number,
                self._new_matches(micro_batch, state.messages),
                state.with_records,
            ),
            lambda: self.store.keep(
                micro_batch, state, self._is_retained, self.timing.window_ms
            ),
        )

    def backfill(self, history: DataFrame, cutover_ms: int) -> None:
        """Process the messages up to ``cutover_ms`` as one batch, before the stream is first started.

        Only the sessions and manifests that can still match are saved as initial state. The stream
        must begin with the messages after the cutover.
        """
        if self.clock.last_step() not in (None, BACKFILL_STEP):
            raise RuntimeError("the stream has already run; a backfill must come first")
        backfill_df = history.filter(f"ts_ms <= {cutover_ms}")
        with staging_scope():
            run_concurrently(
                self.spark,
                lambda: self._deliver_history(backfill_df),
                lambda: self._hand_over(backfill_df),
            )

    def _deliver_history(self, backfill_df: DataFrame) -> None:
        numbered = number_records(
            routing.select_data_records(backfill_df), self.timing.gap_ms, self.keys
        )
        manifests = routing.select_manifests(backfill_df, self.keys)
        matches = find_eager_matches(
            numbered, manifests, self.timing.window_ms, self.keys, size=None
        )
        add_records = partial(
            with_shared_records,
            numbered=numbered,
            keys=self.keys,
            fields=STORED_RECORD_COLUMNS,
        )
        self._deliver(BACKFILL_STEP, matches, add_records)

    def _hand_over(self, backfill_df: DataFrame) -> None:
        records = routing.select_data_records(backfill_df)
        gap_ms = self.timing.gap_ms
        self.clock.advance(BACKFILL_STEP, backfill_df)
        micro_batch = MicroBatch(BACKFILL_STEP, backfill_df, 0, self.clock)
        partition_aggs = [] if "log_partition" in self.keys else [LOG_PARTITION_AGG]
        retained = stage(
            micro_batch.timed(
                sessions(records, gap_ms, self.keys, partition_aggs)
            ).filter(self._is_retained)
        )
        state = self.store.including(
            micro_batch, number_selected_records(records, retained, gap_ms, self.keys)
        )
        self.store.keep(micro_batch, state, self._is_retained, self.timing.window_ms)

    def _new_matches(self, micro_batch: MicroBatch, messages: DataFrame) -> DataFrame:
        snapshots = to_snapshot_summaries(
            routing.select_data_records(messages), [*self.keys, "step_no"]
        )
        if self.coalesce_updates:
            last_snapshot = expr("max(struct(record_count, end_ms, last_seq)) AS last")
            snapshots = snapshots.groupBy(
                *self.keys, "start_ms", "first_seq", "step_no"
            ).agg(last_snapshot)
            snapshots = snapshots.selectExpr("* EXCEPT (last)", "last.*")
        manifests = routing.select_manifests(
            messages, [*self.keys, "step_no AS manifest_step_no"]
        )
        return (
            find_final_matches(
                snapshots, manifests, self.timing.window_ms, self.keys, micro_batch.size
            )
            .filter(f"{micro_batch.number} IN (step_no, manifest_step_no)")
            .drop("step_no", "manifest_step_no")
        )

    def _deliver(
        self,
        batch_id: int,
        matches: DataFrame,
        add_records: Callable[[DataFrame], DataFrame],
    ) -> None:
        notices = matches.withColumn("latency_ms", latency())
        self.deliveries.write(
            batch_id, notices if self.notices_only else add_records(notices)
        )


class SnapshotJoinJob(ClockedJob):
    """Write all manifest-snapshot :attr:`pairs` within the join window, including incomplete ones."""

    reads_payloads = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.store = SessionStore(self.checkpoint)
        self.pairs = StepTable(self.output / "pairs")

    def process(self, micro_batch: MicroBatch) -> None:
        gap_ms = self.timing.gap_ms
        window_ms = self.timing.window_ms
        state = self.store.grown(micro_batch, gap_ms)
        snapshots = to_snapshot_summaries(
            routing.select_data_records(state.messages), [*PRODUCER_KEY, "step_no"]
        )
        manifests = routing.select_manifests(
            state.messages, [*PRODUCER_KEY, "step_no AS manifest_step_no"]
        )
        is_new = f"{micro_batch.number} IN (step_no, manifest_step_no)"
        pairs = build_snapshot_pairs(
            snapshots, manifests, window_ms, tile_by=["step_no"], tile_filter=is_new
        )
        run_concurrently(
            self.spark,
            lambda: self.pairs.write(
                micro_batch.number, pairs.drop("step_no", "manifest_step_no")
            ),
            lambda: self.store.keep(
                micro_batch,
                state,
                f"now_ms - end_ms <= {gap_ms}",
                window_ms,
                records=False,
            ),
        )


class FinalJoinJob(ClockedJob):
    """Write closed sessions whose record count exactly matches a manifest to :attr:`deliveries`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.store = SessionStore(self.checkpoint)
        self.deliveries = StepTable(self.output / "deliveries")
        self._finished = self.checkpoint / "finished"

    def process(self, micro_batch: MicroBatch) -> None:
        if self._finished.exists():
            raise RuntimeError(
                "this job's input was declared finished; start again with a new checkpoint"
            )
        close_ms = self.timing.close_ms
        window_ms = self.timing.window_ms
        state = self.store.grown(micro_batch, self.timing.gap_ms)
        closed_sessions = micro_batch.timed(state.sessions).filter(
            f"now_ms - end_ms > {close_ms}"
        )
        is_new = f"previous_ms - end_ms <= {close_ms} OR step_no = {micro_batch.number}"
        can_match = f"now_ms - end_ms <= {max(close_ms, window_ms)}"
        run_concurrently(
            self.spark,
            lambda: self.deliveries.write(
                micro_batch.number, self._verified(state, closed_sessions, is_new)
            ),
            lambda: self.store.keep(
                micro_batch, state, can_match, close_ms + window_ms
            ),
        )

    def finish(self) -> None:
        """Mark the end of the input and close all open sessions. Call this after :meth:`catch_up`."""
        self._finished.create()
        last_batch_id = self.clock.last_step()
        if last_batch_id is not None:
            state = self.store.contents()
            open_sessions = self.clock.timed(state.sessions, last_batch_id).filter(
                f"now_ms - end_ms <= {self.timing.close_ms}"
            )
            self.deliveries.write(
                last_batch_id + 1, self._verified(state, open_sessions, "true")
            )

    def _verified(
        self, state: StoreContents, closed_sessions: DataFrame, is_new: str
    ) -> DataFrame:
        """Return new matches: the session has just closed, or a manifest has just arrived for a closed session."""
        manifests = routing.select_manifests(state.messages, [*PRODUCER_KEY, "step_no"])
        matches = find_final_matches(closed_sessions, manifests, self.timing.window_ms)
        return state.with_records(
            matches.filter(is_new).drop("step_no", *CLOCK_TIME_COLUMNS)
        )


class OverdueManifestsJob(ClockedJob):
    """Write :attr:`alerts` for manifests whose join window has expired without a delivery.

    ``best_count`` is the highest record count that any of the producer's sessions reached within the window.
    """

    reads_payloads = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.store = SessionStore(self.checkpoint)
        self.alerts = StepTable(self.output / "alerts")

    def process(self, micro_batch: MicroBatch) -> None:
        window_ms = self.timing.window_ms
        state = self.store.grown(micro_batch, self.timing.gap_ms)
        messages = state.messages
        deadline = f"ts_ms + {window_ms}"
        numbered = routing.select_data_records(messages)
        manifest_key = [*PRODUCER_KEY, "manifest_seq"]

        just_expired = f"{deadline} < now_ms AND ({deadline} >= previous_ms OR step_no = {micro_batch.number})"
        due = routing.select_manifests(
            micro_batch.timed(messages).filter(just_expired),
            [*PRODUCER_KEY, f"{deadline} AS deadline_ms"],
        )
        overdue = due.join(
            find_eager_matches(numbered, due, window_ms).select(*manifest_key),
            manifest_key,
            "left_anti",
        )
        deadline_lookups = due.selectExpr(*manifest_key, "deadline_ms AS asked_ms")
        best_counts = (
            join_sessions_as_of(
                deadline_lookups,
                numbered,
                state.sessions,
                2 * window_ms + 1,
                size=messages.count(),
            )
            .groupBy(*manifest_key)
            .agg(F.max("record_count").alias("best_count"))
        )
        self.alerts.write(
            micro_batch.number,
            overdue.join(best_counts, manifest_key, "left").fillna({"best_count": 0}),
        )
        is_retained = f"now_ms - end_ms <= {max(self.timing.gap_ms, 2 * window_ms)}"
        self.store.keep(micro_batch, state, is_retained, 2 * window_ms, records=False)
