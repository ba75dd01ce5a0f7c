"""Reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.tables import get_table_location


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` from ``tables_dir``."""
    return spark.read.parquet(get_table_location(tables_dir, name))
