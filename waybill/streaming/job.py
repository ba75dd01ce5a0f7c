"""Base classes and shared utilities for streaming jobs.

Spark's stateful operators send all rows for a key to one task and keep a session's records in one
state entry, which fails for a heavily skewed producer. Jobs that group by producer therefore apply
the batch operators to each micro-batch (also called a *step*) and store their state in tables.
A micro-batch's output depends only on its input and the previous micro-batch's state, and is
published once under its batch ID, so retries are idempotent.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.operators import routing
from waybill.plans.staging import stage_and_measure, staging_scope
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.folders import Folder
from waybill.sources.stepwise import StepTable
from waybill.streaming.clock import StreamClock

_log = logging.getLogger(__name__)

# A query copies the session config when it starts, so queries with overrides must start one at a time.
_starting = Lock()


def find_obsolete_state_dirs(checkpoint: Folder) -> list[Folder]:
    """Return the state directories a job will never read again: all but those of the last two micro-batches.

    A run only cleans up the directories it wrote. Each restart leaves two micro-batches for housekeeping to delete.
    """
    return [
        state_dir
        for name in sorted(checkpoint.names())
        for state_dir in StepTable(checkpoint / name).folders()[:-2]
    ]


class StreamJob(ABC):
    """Base class for a streaming query with an output directory and a checkpoint directory."""

    # Spark session config overrides for this query only.
    settings: ClassVar[Mapping[str, str]] = {}

    # Whether output is keyed by batch ID. A new checkpoint restarts batch IDs at 0,
    # so it would mistake a previous checkpoint's output for its own.
    numbers_its_output: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, output: str, checkpoint: str) -> None:
        self.spark = spark
        self.output = Folder(spark, output)
        self.checkpoint = Folder(spark, checkpoint)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        if (
            self.numbers_its_output
            and not self.checkpoint.names()
            and self.output.names()
        ):
            raise FileExistsError(
                f"{self.output} was not written from {self.checkpoint}; use a new output folder"
            )
        with _starting:
            writer = self._writer(stream).option(
                "checkpointLocation", (self.checkpoint / "query").location
            )
            original_settings = {
                name: self.spark.conf.get(name) for name in self.settings
            }
            try:
                self._configure(self.settings)
                return (writer.trigger(**trigger) if trigger else writer).start()
            finally:
                self._configure(original_settings)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    def _configure(self, settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            self.spark.conf.set(name, value)


@dataclass(frozen=True)
class StagedMicroBatch:
    """A staged micro-batch of messages, with its row count and minimum ``ts_ms`` (None if empty)."""

    messages: DataFrame
    size: int
    oldest_ms: int | None

    @classmethod
    def stage(
        cls, batch_df: DataFrame, spark: SparkSession, **extra_aggs: Column
    ) -> tuple[StagedMicroBatch, dict]:
        """Read a micro-batch from its source once, computing the global aggregates ``extra_aggs`` in the same pass."""
        messages, metrics = stage_and_measure(
            batch_df, spark, size=F.count("*"), oldest_ms=F.min("ts_ms"), **extra_aggs
        )
        return cls(messages, metrics["size"], metrics["oldest_ms"]), metrics


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of approximately ``size`` messages that have already advanced the ``clock``."""

    number: int
    messages: DataFrame
    size: int
    clock: StreamClock

    def timed(self, df: DataFrame) -> DataFrame:
        """Add the stream times of each row's partition: ``previous_ms``, ``now_ms`` and ``records_ms``."""
        return self.clock.timed(df, self.number)


class ClockedJob(StreamJob):
    """Base class for jobs whose messages arrive in ``ts_ms`` order within each log partition.

    Partitions may be read at any rate. Each producer's messages must stay in order across micro-batches,
    while different producers in the same partition may be up to ``timing.lag_ms`` apart.

    Attributes:
        out_of_order: Messages that arrived late relative to their partition's stream time. They are
            quarantined here because they could have changed results that were already written.
        after_step: Callbacks invoked with the batch ID once a micro-batch's output is written. They run
            again if the micro-batch is retried.
    """

    # Jobs that only count records set this to False to avoid reading payloads from the source.
    reads_payloads: ClassVar[bool] = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        timing: Timing = JOIN_TIMING,
    ) -> None:
        super().__init__(spark, output, checkpoint)
        self.timing = timing
        self.clock = StreamClock(self.checkpoint / "clock", timing)
        self.out_of_order = StepTable(self.output / "out_of_order")
        self.after_step: list[Callable[[int], None]] = []

    @abstractmethod
    def process(self, micro_batch: MicroBatch) -> None:
        """Write the micro-batch's output and state."""

    def take(self, batch_id: int, staged: StagedMicroBatch) -> None:
        """Process the staged messages as micro-batch ``batch_id``."""
        messages = staged.messages
        lag_ms = self.timing.lag_ms
        if (
            staged.size
            and staged.oldest_ms < self.clock.newest(before=batch_id) - lag_ms
        ):
            timed_df = self.clock.with_newest(messages, before=batch_id)
            is_late = expr(f"ts_ms < newest_ms - {lag_ms}")
            self._set_aside(
                batch_id, routing.filter_keyed_messages(timed_df).filter(is_late)
            )
            messages = timed_df.filter(~is_late).drop("newest_ms")
        self.clock.advance(batch_id, staged.messages)
        self.process(MicroBatch(batch_id, messages, staged.size, self.clock))
        for callback in self.after_step:
            callback(batch_id)
        _log.info("%s: step %d took %d messages", self.output, batch_id, staged.size)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        input_df = (
            stream
            if self.reads_payloads
            else stream.withColumn("payload", lit(None).cast("string"))
        )
        return input_df.writeStream.foreachBatch(self._run_step)

    def _run_step(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope():
            staged, _ = StagedMicroBatch.stage(batch_df, self.spark)
            self.take(batch_id, staged)

    def _set_aside(self, batch_id: int, late_messages: DataFrame) -> None:
        if count := late_messages.count():
            self.out_of_order.write(batch_id, late_messages)
            _log.warning(
                "%s: step %d set aside %d messages; consider a longer lag",
                self.output,
                batch_id,
                count,
            )
