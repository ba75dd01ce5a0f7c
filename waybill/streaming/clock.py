"""Stream time tracking, persisted across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from waybill.functions.clock import MIN_TIMESTAMP_MS
from waybill.settings import Timing
from waybill.sources.folders import Folder
from waybill.sources.stepwise import StepTable

# Stream time before a step, after the step, and after the step based on data records only.
CLOCK_TIME_COLUMNS = ("previous_ms", "now_ms", "records_ms")

_CLOCK_SCHEMA = "log_partition INT, newest_ms BIGINT, previous_ms BIGINT, now_ms BIGINT, records_ms BIGINT"


class StreamClock:
    """Track stream time per log partition, as its latest message timestamp minus ``timing.lag_ms``.

    Spark's watermark is global, so it would treat records from slower partitions as late.
    The broadcast clock table has only one row per partition.
    """

    def __init__(self, directory: Folder, timing: Timing) -> None:
        self._times = StepTable(directory, _CLOCK_SCHEMA)
        self._timing = timing

    def advance(self, step: int, messages: DataFrame) -> None:
        """Advance the stream times using ``messages`` and persist them for ``step``."""
        watermark_expr = f"ts_ms - {self._timing.lag_ms}"
        observed_times = messages.selectExpr(
            "int(log_partition) AS log_partition",
            "ts_ms AS newest_ms",
            f"{MIN_TIMESTAMP_MS} AS previous_ms",
            f"{watermark_expr} AS now_ms",
            f"if(kind = 'data' AND producer_id IS NOT NULL, {watermark_expr}, {MIN_TIMESTAMP_MS}) AS records_ms",
        )
        if (previous_times := self._times.latest(before=step)) is not None:
            observed_times = observed_times.unionByName(
                previous_times.withColumn("previous_ms", col("now_ms"))
            )
        times = observed_times.groupBy("log_partition").agg(
            *(F.max(name).alias(name) for name in ("newest_ms", *CLOCK_TIME_COLUMNS))
        )
        if self._timing.shared_clock:
            global_max_times = times.agg(
                struct(*(F.max(name).alias(name) for name in CLOCK_TIME_COLUMNS))
            ).scalar()
            times = times.withColumn("_all", global_max_times).select(
                "log_partition", "newest_ms", "_all.*"
            )
        self._times.supersede(step, times.coalesce(1))

    def timed(self, df: DataFrame, step: int) -> DataFrame:
        """Add the :data:`CLOCK_TIME_COLUMNS` of each row's ``log_partition`` as of ``step``."""
        return df.join(
            broadcast(self._times.read([step]).drop("newest_ms")), "log_partition"
        )

    def with_newest(self, df: DataFrame, before: int) -> DataFrame:
        """Add ``newest_ms``, the latest timestamp in each row's partition prior to step ``before``.

        ``before`` must not be the first step.
        """
        latest_times = self._times.latest(before).select("log_partition", "newest_ms")
        joined_df = df.join(broadcast(latest_times), "log_partition", "left")
        return joined_df.withColumn(
            "newest_ms", expr(f"coalesce(newest_ms, {MIN_TIMESTAMP_MS})")
        )

    def newest(self, before: int) -> int:
        """Return the latest timestamp across all partitions prior to step ``before``."""
        times = self._times.latest(before)
        partition_rows = [] if times is None else times.select("newest_ms").collect()
        return max((row.newest_ms for row in partition_rows), default=MIN_TIMESTAMP_MS)

    def last_step(self) -> int | None:
        """Return the number of the last step that started, or None if no step has."""
        return max(self._times.steps(), default=None)
