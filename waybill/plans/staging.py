"""Avoid recomputation with staging tables on shared storage, caching and single-evaluation columns."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, explode

from waybill.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new location under ``spark.checkpoint.dir``, which every executor can reach."""
    return (
        Folder(spark, _get_checkpoint_root(spark))
        / f"waybill-{purpose}-{uuid.uuid4().hex}"
    )


def stage(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back, using ``read_session`` if given.

    This truncates lineage in a way that survives executor loss, and later scans still prune columns.
    The table is deleted when the enclosing :func:`staging_scope` ends, or otherwise at application exit.
    """
    spark = read_session or rows.sparkSession
    staging_dir = new_scratch_folder(spark, "stage")
    scope = _staged_in_scope.get()
    if scope is not None:
        scope.append(staging_dir)
    rows.write.parquet(staging_dir.location)
    if scope is None:
        staging_dir.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir.location)


def stage_and_measure(
    rows: DataFrame, read_session: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute table-level aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return stage(observed_df, read_session), observation.get


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them in the same pass."""
    staged_df, metrics = stage_and_measure(rows, size=count("*"))
    return staged_df, metrics["size"]


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete tables staged in this context on exit, so that a long-running stream does not accumulate them."""
    staging_dirs: list[Folder] = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context, for reuse across multiple writes.

    Lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines an ordinary column's expression into every filter that references it, which would
    parse a value once per predicate. It cannot inline the output of a generator.
    """
    return rows.withColumn(col_name, explode(array(expr)))


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()
