"""Sessionization by send time for a stream that arrives in offset order with out-of-order timestamps.

A late record can update a session of any age, so these jobs store every session's summary in a table and load
only those within the session gap of each micro-batch. The table is sorted by time, so older files are skipped.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from waybill.operators import routing
from waybill.operators.disorder import (
    build_session_changelog,
    get_dropped_records,
    drop_late_records,
    stream_times,
    find_late_records,
    with_stream_time,
)
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import extend
from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import stage, staging_scope
from waybill.settings import CONSUME_TIMING, JOIN_TIMING, Timing
from waybill.sources.stepwise import StepTable, UpsertTable
from waybill.streaming.job import StagedMicroBatch, StreamJob

# The only record columns that the sessionization rules need.
_RECORD_POSITION_COLUMNS = (*PRODUCER_KEY, "log_partition", "seq", "ts_ms")


class SendTimeJob(StreamJob):
    """Maintain :attr:`sessions`, a summary table in which new records may extend or merge sessions of any age."""

    def __init__(
        self, spark: SparkSession, output: str, checkpoint: str, timing: Timing
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.timing = timing
        self.sessions = UpsertTable(
            self.output / "sessions", [*PRODUCER_KEY, "start_ms"], sorted_by=["end_ms"]
        )

    @abstractmethod
    def process(
        self,
        step: int,
        records: DataFrame,
        row_count: int,
        candidate_sessions: DataFrame | None,
    ) -> None:
        """Write one micro-batch's output, given the stored sessions that its records may affect."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return routing.select_data_records(stream).writeStream.foreachBatch(
            self._run_step
        )

    def _run_step(self, batch_df: DataFrame, step: int) -> None:
        with staging_scope():
            staged_batch, _ = StagedMicroBatch.stage(batch_df, self.spark)
            candidate_sessions = self._sessions_near(
                staged_batch.messages, staged_batch.oldest_ms or 0, step
            )
            self.process(
                step, staged_batch.messages, staged_batch.size, candidate_sessions
            )

    def _sessions_near(
        self, records: DataFrame, min_ts_ms: int, step: int
    ) -> DataFrame | None:
        stored_sessions = self.sessions.read(before=step)
        if stored_sessions is None:
            return None
        gap_ms = self.timing.gap_ms
        bounds = records.groupBy(*PRODUCER_KEY).agg(
            expr(f"min(ts_ms) - {gap_ms} AS _from"),
            expr(f"max(ts_ms) + {gap_ms} AS _to"),
        )
        candidate_sessions = stored_sessions.filter(
            f"end_ms >= {min_ts_ms - gap_ms}"
        ).join(bounds, list(PRODUCER_KEY))
        return stage(
            candidate_sessions.filter("end_ms >= _from AND start_ms <= _to").drop(
                "_from", "_to"
            )
        )


class SessionChangelogJob(SendTimeJob):
    """Write the session changelog to :attr:`changes`: a put per record, and a delete for each session it replaces."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.changes = StepTable(self.output / "changes")

    def process(
        self,
        step: int,
        records: DataFrame,
        row_count: int,
        candidate_sessions: DataFrame | None,
    ) -> None:
        gap_ms = self.timing.gap_ms
        run_concurrently(
            self.spark,
            lambda: self.changes.write(
                step,
                build_session_changelog(records, gap_ms, candidate_sessions, row_count),
            ),
            lambda: self.sessions.apply(
                step,
                extend(candidate_sessions, records, gap_ms),
                deletes=candidate_sessions,
            ),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return super()._writer(stream.select(*_RECORD_POSITION_COLUMNS, "kind"))


class LateSessionsJob(SendTimeJob):
    """Build sessions from on-time records and write those that arrive too late to the :attr:`dropped` table.

    Spark's watermark is global and only advances between micro-batches. Here each record is checked against its
    partition's stream time at its own offset, so the result does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = CONSUME_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.dropped = StepTable(self.output / "dropped")
        self._stream_times = StepTable(self.checkpoint / "stream_times")

    def process(
        self,
        step: int,
        records: DataFrame,
        row_count: int,
        candidate_sessions: DataFrame | None,
    ) -> None:
        previous_times = self._stream_times.latest(before=step)
        stream_time_df = stage(
            with_stream_time(
                records.select(*_RECORD_POSITION_COLUMNS), previous_times, row_count
            )
        )
        late_df = find_late_records(
            stream_time_df, self.timing, candidate_sessions, row_count
        )
        accepted_df = drop_late_records(stream_time_df, late_df)
        dropped_df = get_dropped_records(records, late_df)
        merged_sessions = extend(
            candidate_sessions,
            accepted_df,
            self.timing.gap_ms,
            sums={"late_records": "int(ts_ms < stream_time_ms)"},
        )
        run_concurrently(
            self.spark,
            lambda: self.dropped.write(step, dropped_df),
            lambda: self.sessions.apply(
                step, merged_sessions, deletes=candidate_sessions
            ),
            lambda: self._stream_times.supersede(
                step, stream_times(records, previous_times)
            ),
        )
