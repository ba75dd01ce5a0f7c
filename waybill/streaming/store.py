"""Session state store for streaming jobs, containing session summaries and retained messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from waybill.operators import routing
from waybill.operators.batches import stage_batches, with_shared_records
from waybill.operators.lookups import latest, fill_missing_batches
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import SESSION_ID, number_records
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage
from waybill.sources.folders import Folder
from waybill.sources.stepwise import StepTable
from waybill.streaming.clock import CLOCK_TIME_COLUMNS
from waybill.streaming.job import MicroBatch

STORED_RECORD_COLUMNS = ("ts_ms", "seq", "body_producer_id", "payload")

_STORE_KEYS = ("log_partition", *PRODUCER_KEY)
_MESSAGE_COLUMNS = (
    *_STORE_KEYS,
    *STORED_RECORD_COLUMNS,
    "kind",
    "total_records",
    "created_ms",
    *SESSION_ID,
    "pos",
)


class StoreNotReady(RuntimeError):
    """Raised when no micro-batch has completed for this checkpoint."""


@dataclass(frozen=True)
class StoreContents:
    """Session summaries and messages. Messages include their batch ID (``step_no``), and data records are numbered."""

    sessions: DataFrame
    messages: DataFrame
    keys: tuple[str, ...]

    def with_records(self, batches: DataFrame) -> DataFrame:
        """Attach the stored records to each batch."""
        staged, size = stage_batches(batches)
        records = routing.select_data_records(self.messages)
        return with_shared_records(
            staged if size else staged.limit(0),
            records,
            self.keys,
            STORED_RECORD_COLUMNS,
            size,
        )


class SessionStore:
    """Session state stored under a job's ``checkpoint``. Any process can read it while the job runs.

    Each micro-batch reads only the previous micro-batch's state and retains only what is still needed.
    State is therefore limited to the messages within the retention period plus any open sessions.
    """

    def __init__(self, checkpoint: Folder, keys: Sequence[str] = PRODUCER_KEY) -> None:
        self.keys = tuple(keys)
        self._summaries = StepTable(checkpoint / "sessions")
        self._journal = StepTable(checkpoint / "journal")

    def sessions(self, before: int | None = None) -> DataFrame | None:
        """Return the latest summaries, optionally before a given micro-batch, or None if no micro-batch had run."""
        return self._summaries.latest(before)

    def messages(self, before: int) -> DataFrame | None:
        """Return the messages stored before a given micro-batch, or None if no micro-batch had run."""
        return self._journal.latest(before)

    def contents(self) -> StoreContents:
        """Return the state written by the last completed micro-batch."""
        batch_ids = self._journal.steps()[-1:]
        if not batch_ids:
            raise StoreNotReady(
                f"there is no session store at {self._journal.folder} yet"
            )
        return StoreContents(
            self._summaries.read(batch_ids), self._journal.read(batch_ids), self.keys
        )

    def batches(
        self, producer_ids: Sequence[str] | None = None, latest_only: bool = False
    ) -> DataFrame:
        """Return the stored sessions with their records, optionally filtered by producer."""
        state = self.contents()
        selected = (
            state.sessions
            if producer_ids is None
            else state.sessions.filter(col("producer_id").isin(list(producer_ids)))
        )
        return state.with_records(latest(selected) if latest_only else selected)

    def answer(self, lookups: DataFrame) -> DataFrame:
        """Join each lookup (``lookup_id``, ``producer_id``) to its producer's latest session, or an empty batch if none."""
        state = self.contents()
        latest_sessions = latest(state.sessions, tie_break="-log_partition")
        matched = stage(
            join_skew_aware(
                lookups,
                latest_sessions,
                PRODUCER_KEY,
                "lookup_id",
                details_size=state.sessions.count(),
            )
        )
        return fill_missing_batches(lookups, matched, state.with_records(matched))

    def grown(self, micro_batch: MicroBatch, gap_ms: int) -> StoreContents:
        """Return the state with a micro-batch's messages added, before any eviction."""
        records = routing.select_data_records(micro_batch.messages)
        prev_sessions = self.sessions(before=micro_batch.number)
        return self.including(
            micro_batch,
            number_records(
                records, gap_ms, self.keys, earlier=prev_sessions, size=micro_batch.size
            ),
        )

    def including(self, micro_batch: MicroBatch, numbered: DataFrame) -> StoreContents:
        """Like :meth:`grown`, but takes records that are already numbered within their sessions."""
        manifests = routing.filter_keyed_messages(micro_batch.messages).filter(
            "kind = 'manifest'"
        )
        new_messages = numbered.withColumn("kind", lit("data")).unionByName(
            manifests, allowMissingColumns=True
        )
        messages = stage(
            new_messages.selectExpr(
                *_MESSAGE_COLUMNS, f"{micro_batch.number}L AS step_no"
            )
        )
        snapshot_exprs = ("pos AS record_count", "ts_ms AS end_ms", "seq AS last_seq")
        snapshots = routing.select_data_records(messages).selectExpr(
            *snapshot_exprs, *_STORE_KEYS, *SESSION_ID
        )
        if (prev_sessions := self.sessions(before=micro_batch.number)) is not None:
            snapshots = snapshots.unionByName(prev_sessions)
            messages = messages.unionByName(self.messages(before=micro_batch.number))
        session_key = [*self.keys, *SESSION_ID]
        last_snapshot = F.max(struct(*snapshots.drop(*session_key).columns)).alias(
            "_furthest"
        )
        return StoreContents(
            snapshots.groupBy(*session_key)
            .agg(last_snapshot)
            .select(*session_key, "_furthest.*"),
            messages,
            self.keys,
        )

    def keep_sessions(
        self, micro_batch: MicroBatch, sessions: DataFrame, condition: str
    ) -> DataFrame:
        """Retain the summaries that satisfy a SQL ``condition``, which may reference ``CLOCK_TIME_COLUMNS``."""
        self._summaries.supersede(
            micro_batch.number,
            micro_batch.timed(sessions).filter(condition).drop(*CLOCK_TIME_COLUMNS),
        )
        return self._summaries.read([micro_batch.number])

    def keep(
        self,
        micro_batch: MicroBatch,
        state: StoreContents,
        condition: str,
        lookback_ms: int,
        records: bool = True,
    ) -> None:
        """Retain the summaries that satisfy ``condition`` and the messages from the last ``lookback_ms``.

        If ``records`` is set, also retain all records of the retained sessions.
        """
        retained_sessions = self.keep_sessions(micro_batch, state.sessions, condition)
        messages = micro_batch.timed(state.messages)
        is_retained = f"ts_ms >= now_ms - {lookback_ms}"
        if records:
            session_key = [*self.keys, *SESSION_ID]
            retained_keys = retained_sessions.select(
                *session_key, lit(True).alias("_held")
            )
            messages = join_skew_aware(
                messages,
                retained_keys,
                session_key,
                "seq",
                "left",
                details_size=retained_sessions.count(),
            )
            is_retained += " OR _held"
        self._journal.supersede(
            micro_batch.number,
            messages.filter(is_retained).select(*_MESSAGE_COLUMNS, "step_no"),
        )
