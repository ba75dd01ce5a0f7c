"""Ingest streams into landing tables: raw entries unchanged, and messages with an ingestion timestamp."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions.clock import utc_day
from waybill.operators.formats import ENTRY_ID
from waybill.operators.routing import with_wall_clock
from waybill.plans.staging import stage_and_measure, staging_scope
from waybill.sources.tables import RAW_LOG_SCHEMA
from waybill.streaming.job import StreamJob

_DEDUP_KEYS = ["source_table", *ENTRY_ID]
_FILE_SCHEMA = f"{RAW_LOG_SCHEMA}, source_table STRING, arrived_ms BIGINT"
_PARTITION_COLUMNS = ("topic_folder", "arrival_day")


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union several raw logs, recording each entry's source in ``source_table``."""
    tagged_dfs = (
        entries.withColumn("source_table", lit(name))
        for name, entries in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


class LandingJob(StreamJob):
    """Write each raw entry of an unordered stream exactly once, partitioned by topic and arrival day.

    Duplicates can arrive arbitrarily late, so tracking every entry seen would require unbounded state.
    A duplicate has the same arrival timestamp as the original, so each micro-batch is deduplicated
    only against existing entries in its own time range. This also makes retries idempotent.
    """

    numbers_its_output = False

    def landed(self) -> DataFrame:
        """Return all entries in the landing table."""
        schema = f"{_FILE_SCHEMA}, topic_folder STRING, arrival_day DATE"
        self.output.create()
        return (
            self.spark.read.schema(schema)
            .parquet(self.output.location)
            .drop("topic_folder")
        )

    def progress(self) -> DataFrame:
        """Return the offset range and ingestion statistics of each log partition."""
        return (
            self.landed()
            .groupBy("source_table", "topic", "log_partition")
            .agg(
                expr("count(*) AS entries"),
                expr("min(log_offset) AS first_offset"),
                expr("max(log_offset) AS last_offset"),
                expr("count_if(msg_key IS NULL) AS null_keys"),
                expr("count_if(msg_value IS NULL) AS tombstones"),
                expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
                expr("unix_millis(max(arrived_at)) AS last_arrived_ms"),
            )
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Spark writes no Parquet statistics for timestamps, so also store epoch milliseconds for data skipping.
        timestamped_df = stream.withColumn("arrived_ms", unix_millis("arrived_at"))
        return timestamped_df.withColumn(
            "arrival_day", utc_day("arrived_ms")
        ).writeStream.foreachBatch(self._land)

    def _land(self, batch_df: DataFrame, _batch_id: int) -> None:
        with staging_scope():
            entries, metrics = stage_and_measure(
                batch_df,
                self.spark,
                days=collect_set(col("arrival_day").cast("string")),
                first_ms=F.min("arrived_ms"),
                last_ms=F.max("arrived_ms"),
            )
            new_entries = entries.dropDuplicates(_DEDUP_KEYS)
            if partition_paths := self._folders_of(metrics["days"]):
                existing_df = self.spark.read.schema(_FILE_SCHEMA).parquet(
                    *partition_paths
                )
                existing_in_range = existing_df.filter(
                    col("arrived_ms").between(metrics["first_ms"], metrics["last_ms"])
                )
                new_entries = new_entries.join(
                    existing_in_range, _DEDUP_KEYS, "left_anti"
                )
            output_df = new_entries.withColumn("topic_folder", col("topic")).hint(
                "rebalance", *_PARTITION_COLUMNS
            )
            output_df.write.mode("append").partitionBy(*_PARTITION_COLUMNS).parquet(
                self.output.location
            )

    def _folders_of(self, days: Iterable[str]) -> list[str]:
        """Return the existing partition paths for ``days`` without listing the files of other partitions."""
        partition_names = {f"arrival_day={day}" for day in days}
        topic_dirs = [
            self.output / name
            for name in self.output.names()
            if name.startswith("topic_folder=")
        ]
        return [
            (topic_dir / name).location
            for topic_dir in topic_dirs
            for name in topic_dir.names()
            if name in partition_names
        ]


class StampingJob(StreamJob):
    """Append each message that has a producer ID to a table, with the wall-clock time in ``consumed_ms``."""

    def stamped(self) -> DataFrame:
        """Return all timestamped messages written so far."""
        return self.spark.read.parquet(self.output.location)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        timestamped_df = with_wall_clock(
            stream.filter("producer_id IS NOT NULL"), "consumed_ms"
        )
        return timestamped_df.writeStream.format("parquet").option(
            "path", self.output.location
        )
