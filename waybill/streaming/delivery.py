"""Deliver complete batches to an external system.

External calls cannot be part of a Spark commit, so delivery is at-least-once. Every call for a batch
carries the same ``delivery_id``, which the receiver can use as an idempotency key.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, from_json, lit

from waybill.operators.matching import delivery_id, get_first_matches
from waybill.operators.routing import PRODUCER_KEY
from waybill.plans.staging import stage, stage_and_measure
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.folders import Folder
from waybill.sources.stepwise import StepTable
from waybill.streaming.consuming import ConsumeJob
from waybill.streaming.joining import JoinJob

_RECORDS_TYPE = "ARRAY<STRUCT<ts_ms: BIGINT, seq: BIGINT, body_producer_id: STRING, payload: STRING>>"

# Schema of the dict passed to a receiver, which also includes the ``attempt`` number. Each batch is sent in one call
# regardless of size: ``records`` is an ordered iterator that is only valid for the duration of that call.
DELIVERY_SCHEMA = (
    "delivery_id STRING, producer_id STRING, first_seq BIGINT, last_seq BIGINT, "
    "manifest STRUCT<manifest_seq: BIGINT, body_producer_id: STRING, total_records: INT, created_ms: BIGINT>, "
    f"records {_RECORDS_TYPE}"
)

# Called on the executors. Signals failure by raising an exception.
Receiver = Callable[[dict], None]

_CALL_KEYS = ["delivery_id", "manifest_seq"]
_RECEIPTS_PER_ARROW_BATCH = 10_000


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff settings: the delay doubles on each retry, and the task fails after ``attempts`` tries."""

    attempts: int = 5
    first_pause_seconds: float = 0.1


def call_receiver(
    chunks: DataFrame,
    receiver: Receiver,
    retries: RetryPolicy = RetryPolicy(),
    keys: Sequence[str] = PRODUCER_KEY,
) -> DataFrame:
    """Call ``receiver`` for each delivery and return one receipt per delivery with its number of ``attempts``.

    ``chunks`` holds the deliveries of any rule and should be materialized. Notifications are sent without records.
    Batches are streamed chunk by chunk, so no task holds a whole batch in memory. Failed ones are re-read on retry.
    """
    if "records" not in chunks.columns:
        chunks = chunks.selectExpr(
            "*", "1L AS first_pos", f"CAST(array() AS {_RECORDS_TYPE}) AS records"
        )
    manifest_expr = (
        "struct(manifest_seq, body_producer_id, total_records, created_ms) AS manifest"
    )
    header_expr = f"struct(delivery_id, producer_id, first_seq, last_seq, {manifest_expr}) AS heading"
    chunks_with_id = chunks.withColumn("delivery_id", delivery_id(keys))
    pending_calls = calls = chunks_with_id.selectExpr(
        *_CALL_KEYS, "first_pos", header_expr, "records"
    )
    receipts = []
    for attempt in range(1, retries.attempts + 1):
        results = _attempt_receiver_calls(
            pending_calls, receiver, attempt, is_last=attempt == retries.attempts
        )
        results, metrics = stage_and_measure(results, failed=count_if("failed"))
        receipts.append(
            results.filter("NOT failed").select(
                *_CALL_KEYS, lit(attempt).alias("attempts")
            )
        )
        if not metrics["failed"]:
            break
        pending_calls = calls.join(results.filter("failed"), _CALL_KEYS, "left_semi")
        time.sleep(retries.first_pause_seconds * 2 ** (attempt - 1))
    return reduce(DataFrame.union, receipts)


def _attempt_receiver_calls(
    calls: DataFrame, receiver: Receiver, attempt: int, is_last: bool
) -> DataFrame:
    def send_and_check_failed(chunks: Iterator[pa.StructScalar]) -> bool:
        first_chunk = next(chunks)
        records = (
            record
            for chunk in chain([first_chunk], chunks)
            for record in chunk["records"].as_py()
        )
        try:
            receiver(
                {
                    **first_chunk["heading"].as_py(),
                    "attempt": attempt,
                    "records": records,
                }
            )
        except Exception:
            if is_last:
                raise
            return True
        return False

    def deliver_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(batch.to_struct_array() for batch in batches)
        chunks_by_call = groupby(
            chunks, lambda chunk: {name: chunk[name].as_py() for name in _CALL_KEYS}
        )
        for receipts in batched(
            (
                {**key, "failed": send_and_check_failed(group)}
                for key, group in chunks_by_call
            ),
            _RECEIPTS_PER_ARROW_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(receipts)

    sorted_calls = calls.repartition(*_CALL_KEYS).sortWithinPartitions(
        *_CALL_KEYS, "first_pos"
    )
    return sorted_calls.mapInArrow(
        deliver_partition, "delivery_id STRING, manifest_seq BIGINT, failed BOOLEAN"
    )


def forward_deliveries(
    job: JoinJob | ConsumeJob, receiver: Receiver, retries: RetryPolicy = RetryPolicy()
) -> StepTable:
    """Register a hook on ``job`` that sends each micro-batch's deliveries to ``receiver``; return the receipts table.

    A micro-batch is not committed until all of its calls have succeeded.
    """
    receipts = StepTable(job.output / "receipts")

    def forward_step(step: int) -> None:
        if not receipts.has(step):
            receipts.write(
                step,
                call_receiver(job.deliveries.read([step]), receiver, retries, job.keys),
            )

    job.after_step.append(forward_step)
    return receipts


class DeliveryJob(JoinJob):
    """A join job that calls a receiver instead of writing the delivery table; :attr:`receipts` logs the calls."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        receiver: Receiver,
        timing: Timing = JOIN_TIMING,
        retries: RetryPolicy = RetryPolicy(),
    ) -> None:
        super().__init__(spark, output, checkpoint, timing)
        self.receiver = receiver
        self.retries = retries
        self.receipts = StepTable(self.output / "receipts")

    def _deliver(
        self,
        step: int,
        matches: DataFrame,
        add_records: Callable[[DataFrame], DataFrame],
    ) -> None:
        if not self.receipts.has(step):
            chunks = stage(add_records(get_first_matches(matches)))
            self.receipts.write(
                step, call_receiver(chunks, self.receiver, self.retries)
            )


class DirectoryReceiver:
    """A receiver that stores each delivery as ``<delivery_id>.json`` in a shared directory.

    Files are sharded across 256 subdirectories by the first two hex digits of the ID.
    """

    _SHELVES = 256
    _FILES_PER_ARROW_BATCH = 32

    def __init__(self, directory: Folder) -> None:
        directory.create()
        self.uri = directory.uri
        self._connection: tuple[fs.FileSystem, str] | None = None

    def __call__(self, delivery: dict) -> None:
        filesystem, root = self._connect()
        shard_dir = f"{root}/{delivery['delivery_id'][:2]}"
        target_path = f"{shard_dir}/{delivery['delivery_id']}.json"
        if filesystem.get_file_info(target_path).type != fs.FileType.NotFound:
            return
        filesystem.create_dir(shard_dir)
        temp_path = f"{shard_dir}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as output_stream:
            output_stream.write(
                json.dumps({**delivery, "records": list(delivery["records"])}).encode()
            )
        filesystem.move(temp_path, target_path)

    def held(self, spark: SparkSession) -> DataFrame:
        """Read all stored deliveries. There is one file per delivery, so shards are listed on the executors."""

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents = (
                doc
                for batch in batches
                for shard in batch["id"].to_pylist()
                for doc in self._texts_on(shard)
            )
            for document_batch in batched(documents, self._FILES_PER_ARROW_BATCH):
                yield pa.record_batch([pa.array(document_batch, pa.string())], ["text"])

        json_df = spark.range(self._SHELVES).mapInArrow(read_shards, "text STRING")
        return json_df.select(
            from_json("text", DELIVERY_SCHEMA, {"mode": "FAILFAST"}).alias("held")
        ).select("held.*")

    def _texts_on(self, shard: int) -> Iterator[bytes]:
        filesystem, root = self._connect()
        for file_info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{shard:02x}", allow_not_found=True)
        ):
            if file_info.extension == "json":
                with filesystem.open_input_stream(file_info.path) as input_stream:
                    yield input_stream.read()

    def _connect(self) -> tuple[fs.FileSystem, str]:
        self._connection = self._connection or fs.FileSystem.from_uri(self.uri)
        return self._connection
