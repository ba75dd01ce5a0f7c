"""The output directory where a batch job writes its named tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import new_scratch_folder


@dataclass(frozen=True)
class Output:
    """A job's output directory. :meth:`write` fails if a table exists, to avoid overwriting another run's results."""

    location: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Output:
        """A new folder under ``spark.checkpoint.dir``."""
        return cls(new_scratch_folder(spark, purpose).location)

    def location_of(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.location}/{table_name}"

    def write(
        self,
        table_name: str,
        df: DataFrame,
        partition_cols: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table partitioned by ``partition_cols`` and read it back.

        ``sorted_by`` sorts the rows within each file, so that filters on those columns can
        skip most of the data using Parquet statistics.
        """
        output_df = (
            df.sortWithinPartitions(*partition_cols, *sorted_by) if sorted_by else df
        )
        output_df.write.partitionBy(*partition_cols).parquet(
            self.location_of(table_name)
        )
        return self._read_back(table_name, df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        spark = next(iter(tables.values())).sparkSession
        written_dfs = run_concurrently(
            spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs))

    def replace_folders(
        self, table_name: str, df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and read the whole table back."""
        writer = (
            df.hint("rebalance", *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*partition_cols).parquet(self.location_of(table_name))
        return self._read_back(table_name, df)

    def _read_back(self, table_name: str, df: DataFrame) -> DataFrame:
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self.location_of(table_name))
            .select(*df.columns)
        )
