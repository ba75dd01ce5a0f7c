"""A compact script notation for test messages, and a file stream source for streaming tests."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.awkward import SCHEMAS
from waybill.operators.routing import by_send_time
from waybill.sources.tables import stream_with_schema


def parse_script(
    script: str, producer: str | None = "p", first_seq: int = 1, partition: int = 0
) -> list[dict]:
    """Parse a script into ``message_log`` rows.

    ``D5`` is a data record at 5 seconds; ``M6:3`` is a manifest at 6 seconds that declares 3 records.
    """
    rows = []
    for seq, token in enumerate(script.split(), first_seq):
        seconds, _, total_records = token[1:].partition(":")
        ts_ms = round(float(seconds) * 1000)
        fields = {"kind": "data", "payload": token}
        if total_records:
            fields = {
                "kind": "manifest",
                "total_records": int(total_records),
                "created_ms": ts_ms,
            }
        base_row = {
            "producer_id": producer,
            "body_producer_id": producer,
            "log_partition": partition,
            "seq": seq,
        }
        rows.append(
            {**base_row, **fields, "ts": ts_ms * 1000, "arrived_at": ts_ms * 1000}
        )
    return rows


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    )


def create_messages_df(spark: SparkSession, scripts: dict[str, str]) -> DataFrame:
    """Create a DataFrame of messages from one script per producer."""
    rows = [
        row
        for producer, script in scripts.items()
        for row in parse_script(script, producer)
    ]
    return by_send_time(create_table_df(spark, "message_log", rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.selectExpr(*columns).collect()), key=repr)


def simulate_previous_run(folder: Path | str) -> None:
    """Rename the run markers under ``folder`` so its steps appear to come from another Spark application."""
    for marker in list(Path(folder).rglob("_run-local*")):
        marker.rename(marker.with_name("_run-earlier"))


class FileStreamFixture:
    """A file stream source that tests append files to, with output and checkpoint paths for the streaming job."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "message_log"
    ) -> None:
        self.location, self.output, self.checkpoint = (
            str(folder / name) for name in ("in", "out", "checkpoint")
        )
        Path(self.location).mkdir()
        self.stream = stream_with_schema(spark, self.location, table)
        self._schema = pa.schema(SCHEMAS[table])
        self._files = count()
        self._sent = 0

    @property
    def messages(self) -> DataFrame:
        return by_send_time(self.stream)

    def land(self, rows: list[dict]) -> None:
        pq.write_table(
            pa.Table.from_pylist(rows, self._schema),
            f"{self.location}/{next(self._files)}.parquet",
        )

    def send(self, script: str, producer: str | None = "p", partition: int = 0) -> None:
        rows = parse_script(script, producer, self._sent + 1, partition)
        self._sent += len(rows)
        self.land(rows)
