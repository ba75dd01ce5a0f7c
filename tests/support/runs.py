"""Run the queries required by the selected tests concurrently.

On small tables, query time is dominated by single-threaded planning. All runs are therefore submitted
up front, each in its own Spark session, and a test blocks only on the result it needs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import SparkSession

from waybill.operators.batches import PART_BYTES_SETTING, PART_RECORDS_SETTING
from waybill.plans.skew import BLOCK_ROWS_SETTING
from waybill.queries.catalog import Query
from waybill.queries.common import REPLAY_SLICES_SETTING

SHARED = "sf0.001"
AWKWARD = "awkward"
EMPTY = "empty"

# These limits let a few hundred rows exercise the code paths for skewed producers and oversized batches.
TINY_LIMITS = {
    BLOCK_ROWS_SETTING: "40",
    PART_RECORDS_SETTING: "4",
    PART_BYTES_SETTING: "20000",
}
_EDGE_CASE_SETTINGS = {
    **TINY_LIMITS,
    REPLAY_SLICES_SETTING: "4",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@dataclass(frozen=True)
class Run:
    query: Query
    tables: str

    def __str__(self) -> str:
        return f"{self.query.__name__}-{self.tables}"


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


class QueryResults:
    def __init__(
        self, spark: SparkSession, folders: Mapping[str, str], runs: Iterable[Run]
    ) -> None:
        self._spark = spark
        self._folders = folders
        self._pool = ThreadPoolExecutor(max(1, (os.cpu_count() or 1) - 2))
        self._started: dict[Run, Future] = {
            run: self._pool.submit(self._run, run) for run in dict.fromkeys(runs)
        }

    def __getitem__(self, run: Run) -> pa.Table:
        return self._started[run].result()

    def folder(self, run: Run) -> str:
        return self._folders[run.tables]

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, run: Run) -> pa.Table:
        settings = _EDGE_CASE_SETTINGS if run.tables == AWKWARD else {}
        return run.query(
            create_session(self._spark, settings), self.folder(run)
        ).toArrow()
