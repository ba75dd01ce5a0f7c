"""Date and latency arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_subtract

from waybill.settings import DAY

# Sentinel lower and upper timestamp bounds, with headroom to add durations without overflow.
MIN_TIMESTAMP_MS = -(2**61)
MAX_TIMESTAMP_MS = 2**61


def utc_day(epoch_ms_col: str) -> Column:
    """Convert an epoch-millisecond column to a UTC date."""
    return expr(f"date_from_unix_date(int(floor({epoch_ms_col} / {DAY})))")


def latency(
    completed_ms_col: str = "completed_ms", created_ms_col: str = "created_ms"
) -> Column:
    """Return the latency in milliseconds from manifest creation to delivery.

    The creation timestamp is set by the producer and is untrusted. The result is null on 64-bit
    overflow, so a single invalid manifest cannot fail the job.
    """
    return try_subtract(completed_ms_col, created_ms_col)
