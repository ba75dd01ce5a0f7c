"""Parquet tables updated through atomic, idempotent, numbered commits called steps.

Each step is written to a hidden staging directory and renamed into place. Readers never see a partial
write, and retrying a committed step after a crash is a no-op. Like Spark's streaming checkpoints,
this requires a file system with atomic renames and a single writer per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from waybill.sources.folders import Folder

STEP_COLUMN = "step"


class StepTable:
    """An append-only table with one ``step=N`` directory per step, readable by any Parquet reader."""

    def __init__(self, directory: Folder, schema: str | None = None) -> None:
        """Open the table in ``directory``. Pass ``schema`` to skip schema inference."""
        self.folder = directory
        self._schema: StructType | str | None = schema
        self._run_mark = f"_run-{directory.spark.sparkContext.applicationId}"

    def steps(self, before: int | None = None) -> list[int]:
        """Return the committed step numbers in ascending order, optionally only those less than ``before``."""
        return [
            step
            for step in self.folder.numbers(STEP_COLUMN)
            if before is None or step < before
        ]

    def folders(self, before: int | None = None) -> list[Folder]:
        """Return the directory of each step listed by :meth:`steps`."""
        return [self._folder_of(step) for step in self.steps(before)]

    def has(self, step: int) -> bool:
        """Return whether ``step`` has been committed."""
        return self._folder_of(step).exists()

    def write(
        self, step: int, df: DataFrame, partition_cols: Sequence[str] = ()
    ) -> None:
        """Commit ``df`` as ``step`` unless it exists. ``partition_cols`` only name subdirectories and are not stored."""
        self._schema = df.drop(*partition_cols).schema
        if not self.has(step):
            with self.drafting(step) as staging_dir:
                df.write.partitionBy(*partition_cols).parquet(staging_dir.location)

    @contextmanager
    def drafting(self, step: int) -> Iterator[Folder]:
        """Yield a hidden staging directory. On success, add this run's marker and commit it as ``step``."""
        staging_dir = self.folder.draft()
        try:
            yield staging_dir
            (staging_dir / self._run_mark).create()
            staging_dir.publish_as(self._folder_of(step))
        except Exception:
            staging_dir.remove()
            raise

    def next_step(self) -> int:
        """Return the next step number, starting at 0."""
        return max(self.steps(), default=-1) + 1

    def append(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> None:
        """Commit ``df`` as the next step."""
        self.write(self.next_step(), df, partition_cols)

    def supersede(self, step: int, df: DataFrame) -> None:
        """Write a full snapshot and discard older ones, retaining the previous one in case the step is retried."""
        self.write(step, df)
        self.discard(before=step - 1)

    def without_known(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` that are not already in the table, matching on ``key_cols``."""
        return (
            df.join(self.read().select(*key_cols), list(key_cols), "left_anti")
            if self.steps()
            else df
        )

    def read(self, steps: Iterable[int] | None = None) -> DataFrame:
        """Read the given steps, or all steps by default."""
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        directories = [self.folder] if steps is None else map(self._folder_of, steps)
        df = (reader.schema(self._schema) if self._schema else reader).parquet(
            *map(str, directories)
        )
        self._schema = df.schema
        return df

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read only the latest step, if any. Intended for tables where every step is a full snapshot."""
        steps = self.steps(before)
        return self.read(steps[-1:]) if steps else None

    def discard(self, before: int) -> None:
        """Delete steps older than ``before`` written by this Spark application. Steps from earlier runs are kept."""
        dirs_newest_first = map(self._folder_of, reversed(self.steps(before)))
        for step_dir in takewhile(
            lambda directory: (directory / self._run_mark).exists(), dirs_newest_first
        ):
            step_dir.remove()

    def _folder_of(self, step: int) -> Folder:
        return self.folder / f"{STEP_COLUMN}={step}"


class UpsertTable:
    """A merge-on-read table with one row per key, where write cost scales with the number of changed rows.

    Each step writes only its upserts and deletes. Reads merge them into the latest full snapshot, and
    a new snapshot is taken every ``snapshot_every`` steps. Snapshots are range-sorted by ``sorted_by``,
    so that a filter on those columns skips most of their files.
    """

    def __init__(
        self,
        directory: Folder,
        key: Sequence[str],
        snapshot_every: int = 16,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.sorted_by = list(sorted_by)
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self._snapshots = StepTable(directory / "snapshots")
        self._changes = StepTable(directory / "changes")

    def has(self, step: int) -> bool:
        """Return whether ``step`` or a later step has been applied."""
        return any(
            applied_step >= step
            for applied_step in (*self._snapshots.steps(), *self._changes.steps())
        )

    def apply(
        self, step: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply one step atomically. A key present in both ``deletes`` and ``upserts`` is upserted."""
        if self.has(step):
            return
        snapshot_steps = self._snapshots.steps()
        if not snapshot_steps:
            self._snapshot(step, upserts)
            return
        changes = upserts.withColumn("_alive", lit(True))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(False).alias("_alive"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(step, changes.withColumn("_step", lit(step).cast("bigint")))
        if len(self._steps_after(snapshot_steps[-1])) >= self.snapshot_every:
            self._snapshot(step, self.read())
            self._snapshots.discard(before=snapshot_steps[-1])
            self._changes.discard(before=snapshot_steps[-1] + 1)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the current table state, or its state prior to step ``before``; None if no step had been applied."""
        snapshot_steps = self._snapshots.steps(before)
        if not snapshot_steps:
            return None
        snapshot = self._snapshots.read(snapshot_steps[-1:])
        change_steps = self._steps_after(snapshot_steps[-1], before)
        if not change_steps:
            return snapshot
        changes = self._changes.read(change_steps)
        value_cols = [name for name in snapshot.columns if name not in self.key]
        latest_change = max_by(
            struct("_alive", *value_cols), struct("_step", "_alive")
        ).alias("_row")
        upserts = (
            changes.groupBy(*self.key)
            .agg(latest_change)
            .filter("_row._alive")
            .select(*self.key, "_row.*")
        )
        return (
            snapshot.join(changes, self.key, "left_anti")
            .unionByName(upserts.drop("_alive"))
            .select(*snapshot.columns)
        )

    def _snapshot(self, step: int, df: DataFrame) -> None:
        self._snapshots.write(
            step, df.orderBy(*self.sorted_by) if self.sorted_by else df
        )

    def _steps_after(self, snapshot_step: int, before: int | None = None) -> list[int]:
        return [step for step in self._changes.steps(before) if step > snapshot_step]
