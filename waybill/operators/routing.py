"""Split a mixed message log into data records and manifests.

Operators share the *messages* schema: ``producer_id``, ``log_partition``, ``seq`` (arrival order
within a producer), ``ts_ms`` (the timestamp used for sessionization), ``arrived_ms``, ``kind``,
``body_producer_id``, ``payload``, ``total_records`` and ``created_ms``. Everything in this module
supports both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, unix_millis, when

PRODUCER_KEY = ("producer_id",)

# Raw log consumers keep state per partition, even when a key appears in more than one partition.
PARTITION_PRODUCER_KEY = ("log_partition", "producer_id")


def by_send_time(message_log: DataFrame) -> DataFrame:
    """Return messages with ``ts_ms`` set to the event time assigned by the producer."""
    return _with_time_columns(message_log, "ts")


def by_arrival_time(message_log: DataFrame) -> DataFrame:
    """Return messages with ``ts_ms`` set to the recorded arrival time, as seen by a live consumer."""
    return _with_time_columns(message_log, "arrived_at")


def with_wall_clock(messages: DataFrame, output_column: str = "ts_ms") -> DataFrame:
    """Set ``output_column`` to the current processing time.

    For streams this is the micro-batch start time. Spark checkpoints it with the offsets, so a
    replayed micro-batch gets the same timestamp.
    """
    return messages.withColumn(output_column, unix_millis(current_timestamp()))


def split(df: DataFrame, branches: Mapping[str, Column]) -> dict[str, DataFrame]:
    """Route each row to the first branch whose condition matches, dropping unmatched rows."""
    branch = coalesce(*(when(condition, name) for name, condition in branches.items()))
    return {name: df.filter(branch == name) for name in branches}


def filter_keyed_messages(messages: DataFrame) -> DataFrame:
    """Keep data records and manifests with a non-null producer; no other messages contribute to a batch."""
    return messages.filter("producer_id IS NOT NULL AND kind IN ('data', 'manifest')")


def select_data_records(messages: DataFrame) -> DataFrame:
    """Select data records with a non-null producer and drop the manifest fields."""
    return messages.filter("producer_id IS NOT NULL AND kind = 'data'").drop(
        "kind", "total_records", "created_ms"
    )


def select_manifests(
    messages: DataFrame, keep_columns: Sequence[str] = PRODUCER_KEY
) -> DataFrame:
    """Select manifests with a non-null producer, aliasing columns so they can be joined to records.

    A null count or creation time defaults to 0. ``keep_columns`` lists additional columns or SQL expressions.
    """
    return messages.filter("producer_id IS NOT NULL AND kind = 'manifest'").selectExpr(
        *keep_columns,
        "seq AS manifest_seq",
        "ts_ms AS manifest_ms",
        "body_producer_id",
        "coalesce(total_records, 0) AS total_records",
        "coalesce(created_ms, 0) AS created_ms",
    )


def max_timestamp(messages: DataFrame) -> Column:
    """Return the maximum ``ts_ms`` as a scalar subquery."""
    return messages.agg(F.max("ts_ms")).scalar()


def _with_time_columns(message_log: DataFrame, time_column: str) -> DataFrame:
    timestamps = {
        "ts_ms": unix_millis(time_column),
        "arrived_ms": unix_millis("arrived_at"),
    }
    return message_log.withColumns(timestamps).drop("ts", "arrived_at")
