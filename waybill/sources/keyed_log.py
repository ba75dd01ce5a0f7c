"""A partitioned, keyed log stored as Parquet files, for pipelines that run without a broker."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from waybill.plans.concurrent import run_concurrently
from waybill.plans.ordered import build_ordered_groups, running_sum
from waybill.plans.skew import join_skew_aware
from waybill.sources.folders import Folder
from waybill.sources.stepwise import StepTable

DEFAULT_PARTITIONS = 12
MESSAGE_ID_COLUMNS = ("producer_id", "seq")

# Metadata committed with each append. The underscore prefix hides it from readers of the log entries.
_OFFSETS = "_ends/offsets"
_RECEIPTS = "_ends/receipts"
_OFFSETS_SCHEMA = "log_partition INT, last_offset BIGINT"


class KeyedLog:
    """An append-only log that preserves per-producer order, with contiguous offsets from 0 in each partition.

    Each append also stores the last offset per partition and the last ``seq`` of its producers, so the next append
    does not scan existing entries. The number of ``partitions`` is fixed by the first append.
    """

    def __init__(self, directory: Folder, partitions: int | None = None) -> None:
        self._spark = directory.spark
        self._table = StepTable(directory)
        self.partitions = (
            self._offsets().count()
            if self.appends()
            else partitions or DEFAULT_PARTITIONS
        )
        if partitions not in (None, self.partitions):
            raise ValueError(
                f"{directory} has {self.partitions} partitions, not {partitions}"
            )

    def appends(self) -> list[int]:
        """Return the IDs of the committed appends, starting at 0."""
        return self._table.steps()

    def read(self, append_ids: Iterable[int] | None = None) -> DataFrame | None:
        """Read the given appends (default: all) with ``log_partition`` and ``log_offset``; None for a new log."""
        return self._table.read(append_ids) if self.appends() else None

    def receipts(self) -> DataFrame | None:
        """Return the last ``seq`` per producer, append and ``receipt_keys`` value, or None before the first append."""
        paths = [str(step_dir / _RECEIPTS) for step_dir in self._table.folders()]
        return self._spark.read.parquet(*paths) if paths else None

    def append(self, entries: DataFrame) -> None:
        """Atomically append entries, skipping those at or below the last logged ``seq`` of their ``producer_id``."""
        if (receipts := self.receipts()) is not None:
            last_seq_df = receipts.groupBy("producer_id").agg(
                F.max("seq").alias("_sent")
            )
            joined_df = join_skew_aware(
                entries, last_seq_df, ["producer_id"], "seq", "left"
            )
            entries = joined_df.filter("_sent IS NULL OR seq > _sent").select(
                *entries.columns
            )
        row_count = entries.count()
        assigned_df = self.place(entries, ("seq", "producer_id"), row_count)
        self.append_placed(
            assigned_df.repartitionByRange("log_partition", "log_offset"),
            is_empty=not row_count,
        )

    def place(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        row_count: int,
        entries_per_row: str = "1",
    ) -> DataFrame:
        """Assign each row a ``log_partition`` by producer hash and the next ``log_offset`` in ``order_by`` order.

        ``row_count`` may be an estimate. A row that represents ``entries_per_row`` consecutive entries gets
        the offset of the last one.
        """
        hashed_df = df.withColumn(
            "log_partition",
            expr(f"int(pmod(xxhash64(producer_id), {self.partitions}))"),
        )
        ranked_df = (
            build_ordered_groups(hashed_df, ["log_partition"], order_by, row_count)
            .forward(_rank=running_sum(entries_per_row))
            .rows
        )
        joined_df = ranked_df.join(broadcast(self._offsets()), "log_partition")
        return joined_df.withColumn("log_offset", expr("last_offset + _rank")).drop(
            "last_offset", "_rank"
        )

    def append_placed(
        self, entries: DataFrame, is_empty: bool, receipt_keys: Sequence[str] = ()
    ) -> None:
        """Atomically append entries that are range-partitioned by the partitions and offsets from :meth:`place`.

        File modification times follow offset order within each partition, so a file stream reads them in that order.
        """
        if is_empty and self.appends():
            return
        previous_offsets = self._offsets()
        with self._table.drafting(self._table.next_step()) as staging_dir:
            if is_empty:
                # Write an empty file to record the schema of a new log.
                entries.write.parquet(staging_dir.location)
            else:
                output_df = entries.withColumn("partition", col("log_partition"))
                sorted_df = output_df.sortWithinPartitions("partition", "log_offset")
                sorted_df.write.partitionBy("partition").parquet(staging_dir.location)
                for partition_id in staging_dir.numbers("partition"):
                    (staging_dir / f"partition={partition_id}").date_in_name_order()
            reader = self._spark.read.option("recursiveFileLookup", True).schema(
                entries.schema
            )
            written_df = reader.parquet(staging_dir.location)
            receipts = written_df.groupBy("producer_id", *receipt_keys).agg(
                F.max("seq").alias("seq")
            )
            all_offsets = previous_offsets.union(
                written_df.select("log_partition", "log_offset")
            )
            last_offsets = all_offsets.groupBy("log_partition").agg(
                F.max("last_offset").alias("last_offset")
            )
            run_concurrently(
                self._spark,
                lambda: receipts.write.parquet(str(staging_dir / _RECEIPTS)),
                lambda: last_offsets.coalesce(1).write.parquet(
                    str(staging_dir / _OFFSETS)
                ),
            )

    def _offsets(self) -> DataFrame:
        """Return one row per partition with its last offset, or -1 if the partition is empty."""
        if step_dirs := self._table.folders():
            return self._spark.read.schema(_OFFSETS_SCHEMA).parquet(
                str(step_dirs[-1] / _OFFSETS)
            )
        return self._spark.range(0, self.partitions, 1, 1).selectExpr(
            "int(id) AS log_partition", "-1L AS last_offset"
        )
