"""Inputs and scratch locations shared by the queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.applications import Application
from waybill.operators.routing import by_arrival_time, by_send_time
from waybill.plans.staging import new_scratch_folder
from waybill.settings import SECOND
from waybill.sources.folders import Folder
from waybill.sources.replay import Replay, compute_slice_boundaries
from waybill.sources.tables import read_table, stream_with_schema
from waybill.streaming.job import StreamJob

# Number of slices in a replayed table. The job is stopped and resumed between slices.
REPLAY_SLICES_SETTING = "spark.waybill.replaySlices"
DEFAULT_REPLAY_SLICES = 2

ARRIVAL_MS_EXPR = "unix_millis(arrived_at)"

# A high-traffic timestamp halfway through the standard logs.
LOG_MIDPOINT_MS = (
    int(datetime(2025, 3, 18, 0, 5, tzinfo=timezone.utc).timestamp()) * SECOND
)

Job = TypeVar("Job", bound=StreamJob)


def read_messages_by_send_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the message log, using send time as event time."""
    return by_send_time(read_table(spark, tables_dir, "message_log"))


def explode_lookup_results(results_df: DataFrame) -> DataFrame:
    """Explode lookup results into one row per record; an empty batch becomes one row at position 0."""
    return results_df.selectExpr(
        "*", "posexplode_outer(records.payload) AS (index, payload)"
    ).selectExpr(
        "lookup_id",
        "producer_id",
        "coalesce(first_pos + index, 0) AS pos",
        "payload",
        "start_ms",
        "end_ms",
    )


@dataclass(frozen=True)
class ReplayedRun:
    """Input, output and checkpoint locations for one run of a streaming job over a replayed table."""

    folder: Folder
    replay: Replay

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_expr: str,
        purpose: str,
        cuts: Sequence[int] | None = None,
    ) -> ReplayedRun:
        """Slice ``df`` by the SQL expression ``order_expr``, evenly unless ``cuts`` specifies the boundaries."""
        spark = df.sparkSession
        if cuts is None:
            cuts = compute_slice_boundaries(
                df,
                order_expr,
                int(spark.conf.get(REPLAY_SLICES_SETTING, str(DEFAULT_REPLAY_SLICES))),
            )
        run_dir = new_scratch_folder(spark, purpose)
        slices_dir = run_dir / "replay"
        replay = Replay(df, order_expr, cuts, slices_dir)
        slices_dir.remove_at_exit()
        return cls(run_dir, replay)

    @property
    def input(self) -> str:
        """The input directory that receives the slices."""
        return self.replay.inbox.location

    @property
    def output(self) -> str:
        """The directory for the job's output tables."""
        return (self.folder / "output").location

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory from which the job resumes."""
        return (self.folder / "checkpoint").location

    def stream(self, table: str) -> DataFrame:
        """Read the slices as a stream with the schema of the standard ``table``."""
        return stream_with_schema(self.folder.spark, self.input, table)

    def drive(self, job_class: type[Job], stream_df: DataFrame, **job_options) -> Job:
        """Start a new job for each slice, resuming only from persisted state, and return the last job."""
        for _ in self.replay:
            job = job_class(
                self.folder.spark, self.output, self.checkpoint, **job_options
            )
            job.catch_up(stream_df)
        return job

    def resume(self, app_factory: Callable[..., Application], **options) -> Application:
        """Run a new application on the slices released so far, quarantining invalid entries."""
        locations = self.input, self.output, self.checkpoint
        application = app_factory(
            self.folder.spark, *locations, on_error="quarantine", **options
        )
        application.catch_up()
        return application


def replay_messages(
    spark: SparkSession,
    tables_dir: str,
    job_class: type[Job],
    order_expr: str = ARRIVAL_MS_EXPR,
    prepare: Callable[[DataFrame], DataFrame] = by_arrival_time,
    **job_options,
) -> Job:
    """Stream the message log through a job, ordered by ``order_expr``, and return the finished job."""
    run = ReplayedRun.of(
        read_table(spark, tables_dir, "message_log"), order_expr, job_class.__name__
    )
    return run.drive(job_class, prepare(run.stream("message_log")), **job_options)
