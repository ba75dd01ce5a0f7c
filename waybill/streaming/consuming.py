"""Streaming implementation of the consume rule, with expiry of sessions that no manifest matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from waybill.functions.clock import latency
from waybill.operators import routing
from waybill.operators.consuming import (
    COMPLETE,
    INCOMPLETE,
    STORED,
    build_check_report,
    consume,
)
from waybill.operators.sessions import SESSION_ID, number_from_session_end
from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import stage
from waybill.settings import CONSUME_TIMING, Timing
from waybill.sources.stepwise import StepTable
from waybill.streaming.clock import CLOCK_TIME_COLUMNS
from waybill.streaming.job import ClockedJob, MicroBatch
from waybill.streaming.store import StoreContents, SessionStore


class ConsumeJob(ClockedJob):
    """Deliver and delete each session that a manifest confirms as complete, and expire unmatched sessions.

    Attributes:
        deliveries: Each complete batch, written once with its manifest and records.
        warnings: Manifest checks that found a count mismatch (``incomplete``) or no records (``no_data``).
        expired: Sessions past their retention period, with their records. Expiry is based on stream time,
            so sessions of idle producers are cleaned up too.
        store: The state store of pending sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = CONSUME_TIMING,
        keys: Sequence[str] = routing.PRODUCER_KEY,
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.keys = tuple(keys)
        self.store = SessionStore(self.checkpoint, keys)
        self.deliveries = StepTable(self.output / "deliveries")
        self.warnings = StepTable(self.output / "warnings")
        self.expired = StepTable(self.output / "expired")

    def process(self, batch: MicroBatch) -> None:
        stored_sessions = self.store.sessions(before=batch.number)
        outcomes = stage(
            consume(
                batch.messages,
                self.timing,
                keys=self.keys,
                order=("ts_ms", "seq"),
                stored=stored_sessions,
                size=batch.size,
            )
        )
        status = col("status")
        manifests = routing.select_manifests(batch.messages, self.keys)
        state, checks = run_concurrently(
            self.spark,
            lambda: self._grown(batch, outcomes.filter(status != INCOMPLETE)),
            lambda: stage(build_check_report(manifests, outcomes, self.keys)),
        )
        complete_df = checks.filter(status == COMPLETE).withColumn(
            "latency_ms", latency("manifest_ms")
        )
        pending_df = state.sessions.join(
            outcomes.filter(status == STORED), [*self.keys, *SESSION_ID], "left_semi"
        )
        expiry_expr = f"end_ms + {self.timing.retention_ms}"
        expired_df = (
            batch.timed(pending_df)
            .withColumn("expired_ms", expr(expiry_expr))
            .filter("expired_ms <= now_ms")
        )
        run_concurrently(
            self.spark,
            lambda: self.deliveries.write(
                batch.number, state.with_records(complete_df)
            ),
            lambda: self.expired.write(
                batch.number, state.with_records(expired_df.drop(*CLOCK_TIME_COLUMNS))
            ),
            lambda: self.warnings.write(
                batch.number, checks.filter(status != COMPLETE)
            ),
            lambda: self.store.keep(
                batch,
                replace(state, sessions=pending_df),
                f"{expiry_expr} > now_ms",
                lookback_ms=0,
            ),
        )

    def _grown(self, batch: MicroBatch, sessions: DataFrame) -> StoreContents:
        """Return the store contents with the micro-batch's records assigned to ``sessions``, delivered or pending."""
        numbered_df = number_from_session_end(
            routing.select_data_records(batch.messages), sessions, self.keys, batch.size
        )
        return self.store.including(batch, numbered_df)
