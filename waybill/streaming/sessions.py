"""Maintain session tables from a time-ordered message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from waybill.operators import routing
from waybill.operators.lookups import latest
from waybill.operators.matching import MANIFEST_COLUMNS
from waybill.operators.routing import PRODUCER_KEY
from waybill.operators.sessions import LOG_PARTITION_AGG, extend
from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import stage
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.stepwise import StepTable, UpsertTable
from waybill.streaming.clock import CLOCK_TIME_COLUMNS
from waybill.streaming.job import ClockedJob, MicroBatch
from waybill.streaming.store import SessionStore

# Also bounds the number of bucket IDs that a micro-batch collects to the driver to filter its table scan.
NUM_KEY_BUCKETS = 4_096


class ClosedSessionsJob(ClockedJob):
    """Emit each session with its records once the session gap and grace period have elapsed.

    Sessions are appended to :attr:`closed`. Only data records with a producer ID advance stream time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.store = SessionStore(self.checkpoint)
        self.closed = StepTable(self.output / "closed_sessions")

    def process(self, micro_batch: MicroBatch) -> None:
        state = self.store.grown(micro_batch, self.timing.gap_ms)
        is_open = f"now_ms - end_ms <= {self.timing.close_ms}"
        closed_sessions = (
            micro_batch.timed(state.sessions)
            .filter(f"NOT ({is_open})")
            .drop(*CLOCK_TIME_COLUMNS)
        )
        run_concurrently(
            self.spark,
            lambda: self.closed.write(
                micro_batch.number, state.with_records(closed_sessions)
            ),
            lambda: self.store.keep(micro_batch, state, is_open, lookback_ms=0),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return super()._writer(
            routing.filter_keyed_messages(stream).filter("kind = 'data'")
        )


class SessionTableJob(ClockedJob):
    """Maintain a :attr:`table` with one summary row per session, including open sessions."""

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
        self.table = UpsertTable(self.output / "sessions", [*PRODUCER_KEY, "start_ms"])

    def process(self, micro_batch: MicroBatch) -> None:
        stored_sessions = self.store.sessions(before=micro_batch.number)
        prev_sessions = (
            None
            if stored_sessions is None
            else stored_sessions.withColumn("_added", lit(0))
        )
        sums = {"payload_bytes": "payload_bytes", "_added": "1"}
        records = routing.select_data_records(micro_batch.messages)
        updated_sessions = stage(
            extend(
                prev_sessions,
                records,
                self.timing.gap_ms,
                sums=sums,
                extra=[LOG_PARTITION_AGG],
            )
        )
        self.store.keep_sessions(
            micro_batch,
            updated_sessions.drop("_added"),
            f"now_ms - end_ms <= {self.timing.gap_ms}",
        )
        self.table.apply(
            micro_batch.number, updated_sessions.filter("_added > 0").drop("_added")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return super()._writer(
            stream.withColumn(
                "payload_bytes", expr("coalesce(octet_length(payload), 0)")
            )
        )


class CurrentBatchJob(ClockedJob):
    """Maintain a :attr:`table` of each producer's latest session and manifest, and whether they match.

    The table is sorted by ``bucket``, a hash of the producer key, so a micro-batch reads only its producers' buckets.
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
        self.table = UpsertTable(
            self.output / "current_batches",
            ["bucket", *PRODUCER_KEY],
            sorted_by=["bucket"],
        )

    def process(self, micro_batch: MicroBatch) -> None:
        messages = routing.filter_keyed_messages(micro_batch.messages)
        bucket = pmod(xxhash64(*PRODUCER_KEY), lit(NUM_KEY_BUCKETS))
        manifests = routing.select_manifests(messages).select(
            *PRODUCER_KEY, struct(*MANIFEST_COLUMNS).alias("manifest")
        )
        existing_df = self.table.read(before=micro_batch.number)
        prev_sessions = None
        if existing_df is not None:
            bucket_ids = messages.agg(collect_set(bucket)).first()[0]
            pruned_df = existing_df.filter(
                f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
            )
            affected_df = pruned_df.join(
                messages.select(*PRODUCER_KEY).distinct(),
                list(PRODUCER_KEY),
                "left_semi",
            )
            prev_sessions = affected_df.filter("record_count > 0")
            manifests = manifests.unionByName(
                affected_df.select(*PRODUCER_KEY, "manifest")
            )

        latest_manifests = manifests.groupBy(*PRODUCER_KEY).agg(
            F.max("manifest").alias("manifest")
        )
        in_window = f"abs(manifest.manifest_ms - end_ms) <= {self.timing.window_ms}"
        is_match = f"record_count = manifest.total_records AND {in_window}"
        upserts = (
            latest(
                extend(
                    prev_sessions,
                    routing.select_data_records(messages),
                    self.timing.gap_ms,
                )
            )
            .join(latest_manifests, list(PRODUCER_KEY), "full")
            .withColumns(
                {"is_complete": expr(f"coalesce({is_match}, false)"), "bucket": bucket}
            )
            .fillna({"record_count": 0})
        )
        self.table.apply(micro_batch.number, upserts)
