"""Tests for incremental appends and idempotent writes to the tables and logs that jobs maintain."""

from __future__ import annotations

from datetime import date
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.support import brute_force
from tests.support.runs import AWKWARD, create_session
from tests.support.scripts import (
    simulate_previous_run,
    create_table_df,
    create_messages_df,
    collect_sorted_tuples,
)
from waybill.jobs import sending
from waybill.jobs.state import MergedSessions
from waybill.operators import framing
from waybill.operators.batches import flatten_records
from waybill.operators.formats import JsonFormat
from waybill.sources.folders import Folder
from waybill.sources.keyed_log import KeyedLog
from waybill.sources.output import Output
from waybill.sources.stepwise import StepTable, UpsertTable
from waybill.sources.tables import read_table


def test_step_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = StepTable(Folder(spark, tmp_path))
    with pytest.raises(Exception, match="disk full"):
        table.write(
            0,
            spark.range(8).selectExpr("if(id = 7, raise_error('disk full'), id) AS id"),
        )
    assert table.steps() == []
    table.write(0, spark.range(2))
    StepTable(Folder(spark, tmp_path)).write(0, spark.range(50))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "step", "id") == [
        (0, 0),
        (0, 1),
    ]


def test_discard_removes_only_steps_from_current_run(spark, tmp_path):
    StepTable(Folder(spark, tmp_path)).write(0, spark.range(1))
    simulate_previous_run(tmp_path)
    table = StepTable(Folder(spark, tmp_path))
    table.append(spark.range(1))
    table.append(spark.range(1))
    table.discard(before=2)
    assert table.steps() == [0, 2]


def test_upserts_and_deletes_persist_across_snapshots(spark, tmp_path):
    table, expected = (
        UpsertTable(Folder(spark, tmp_path), ["key"], snapshot_every=2),
        {},
    )
    assert table.read() is None
    for step in range(6):
        previous_state = dict(expected)
        upserts, deletes = {step % 3: step, 10 + step: None}, [step % 3, 9 + step]
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        table.apply(
            step,
            spark.createDataFrame(list(upserts.items()), "key INT, value INT"),
            spark.createDataFrame(zip(deletes), "key INT"),
        )
        assert dict(table.read().collect()) == expected
    assert dict(table.read(before=5).collect()) == previous_state
    table.apply(1, spark.createDataFrame([(0, -1)], "key INT, value INT"))
    assert (
        dict(UpsertTable(Folder(spark, tmp_path), ["key"]).read().collect()) == expected
    )


def test_keyed_log_keeps_offsets_contiguous_and_ignores_retried_append(tiny, tmp_path):
    def create_entries_df(start: int, end: int):
        return tiny.range(start, end).selectExpr(
            "string(greatest(id % 9, 4)) AS producer_id", "id AS seq"
        )

    for start, end in [(0, 0), (0, 200), (0, 200), (150, 300)]:
        KeyedLog(Folder(tiny, tmp_path), partitions=3).append(
            create_entries_df(start, end)
        )
    entries = KeyedLog(Folder(tiny, tmp_path)).read().toArrow().to_pylist()
    assert sorted(entry["seq"] for entry in entries) == list(range(300))
    for partition in brute_force.group_rows(entries, "log_partition").values():
        partition.sort(key=lambda entry: entry["seq"])
        assert [entry["log_offset"] for entry in partition] == list(
            range(len(partition))
        )


def test_sender_rerun_sends_only_new_requests(spark, tmp_path):
    def send(*record_counts: int | None, topic: str = "json"):
        rows = [
            {
                "request_id": i,
                "producer_id": "p",
                "record_count": count,
                "topic": topic,
                "requested_at": 0,
            }
            for i, count in enumerate(record_counts)
        ]
        requests_df = create_table_df(spark, "batch_requests", rows)
        return sending.send_requests(
            requests_df, topic, JsonFormat(), f"{tmp_path}/log", f"{tmp_path}/rejects"
        )

    send(2, None)
    log_df = send(2, None, 1).read()
    assert collect_sorted_tuples(log_df, "seq", "request_id", "kind") == [
        (1, 0, "data"),
        (2, 0, "data"),
        (3, 0, "manifest"),
        (4, 2, "data"),
        (5, 2, "manifest"),
    ]
    assert collect_sorted_tuples(log_df, "seq", "log_offset") == [
        (seq, seq - 1) for seq in range(1, 6)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rejects"), "request_id", "reason"
    ) == [(1, "null_record_count")]
    with pytest.raises(ValueError, match="another topic"):
        send(1, topic="other")


def test_sender_preserves_partition_count_without_reading_existing_entries(
    spark, tmp_path
):
    def send(request_count: int, partitions: int | None) -> KeyedLog:
        base_request = {
            "producer_id": "p",
            "record_count": 1,
            "topic": "json",
            "requested_at": 0,
        }
        requests_df = create_table_df(
            spark,
            "batch_requests",
            [{**base_request, "request_id": i} for i in range(request_count)],
        )
        locations = f"{tmp_path}/log", f"{tmp_path}/rejects"
        return sending.send_requests(
            requests_df, "json", JsonFormat(), *locations, partitions
        )

    send(1, partitions=1)
    # Corrupt the existing entries so that any attempt to read them fails.
    (file,) = tmp_path.glob("log/step=0/partition=*/*.parquet")
    file.write_bytes(b"unreadable")
    appended_df = send(2, partitions=None).read([1])
    assert collect_sorted_tuples(
        appended_df, "request_id", "seq", "log_partition", "log_offset"
    ) == [(1, 3, 0, 2), (1, 4, 0, 3)]
    with pytest.raises(ValueError, match="has 1 partitions"):
        send(2, partitions=5)


def test_partition_file_modification_times_follow_offset_order(spark, tmp_path):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    KeyedLog(Folder(session, tmp_path)).append(
        session.range(400).selectExpr("'p' AS producer_id", "id AS seq")
    )
    files = sorted(
        tmp_path.glob("step=0/partition=*/*.parquet"),
        key=lambda file: file.stat().st_mtime_ns,
    )
    offsets = [
        offset
        for file in files
        for offset in pq.read_table(file)["log_offset"].to_pylist()
    ]
    assert len(files) > 1 and offsets == list(range(400))


def test_sender_assigns_contiguous_offsets_per_partition_in_request_order(
    tiny, folders, tmp_path
):
    requests_df = read_table(tiny, folders[AWKWARD], "batch_requests").withColumn(
        "topic", lit("json")
    )
    log = sending.send_requests(
        requests_df, "json", JsonFormat(), f"{tmp_path}/log", f"{tmp_path}/rejects"
    )
    entries = (
        log.read()
        .select("log_partition", "log_offset", "log_ts", "request_id", "seq")
        .toArrow()
        .to_pylist()
    )
    partitions = brute_force.group_rows(entries, "log_partition").values()
    assert len(partitions) > 1
    for partition in partitions:
        partition.sort(key=itemgetter("log_ts", "request_id", "seq"))
        assert [entry["log_offset"] for entry in partition] == list(
            range(len(partition))
        )


def test_framing_accepts_any_payload_type(spark):
    outbox_df = spark.range(3).selectExpr(
        "id % 2 AS record_id",
        "'p' AS producer_id",
        "1L AS batch_id",
        "int(1 - id % 2) AS line_no",
        "map('n', array(id % 2)) AS payload",
        "timestamp_millis(5) AS written_at",
    )
    framed_df = framing.frame_batches(framing.validate_outbox(outbox_df)[0])
    expected = [(1, {"n": [1]}, None), (2, {"n": [0]}, None), (3, None, 2)]
    assert (
        collect_sorted_tuples(framed_df, "seq", "payload", "total_records") == expected
    )


def test_session_merge_is_idempotent_and_orders_records_by_time(tiny, tmp_path):
    def make_stored_session(*seconds: int, manifest=None) -> dict:
        records = [
            {"ts_ms": ts * 1000, "seq": 0, "payload": f"S{ts}"} for ts in seconds
        ]
        bounds = {"start_ms": seconds[0] * 1000, "end_ms": seconds[-1] * 1000}
        return {"producer_id": "p", **bounds, "records": records, "manifest": manifest}

    merged = MergedSessions(Folder(tiny, tmp_path))
    stored_sessions = [
        make_stored_session(0, 10, 20),
        make_stored_session(250, 260, manifest={"total_records": 9}),
        make_stored_session(900),
    ]
    merged.start_from(create_table_df(tiny, "stored_sessions", stored_sessions))
    for load_id, script in [(1, "D135 D5"), (1, "D135 D5"), (2, "D300")]:
        merged.merge(load_id, create_messages_df(tiny, {"p": script}))

    records = flatten_records(merged.table.read()).orderBy("start_ms", "pos").collect()
    assert [
        record.payload for record in records
    ] == "S0 D5 S10 S20 D135 S250 S260 D300 S900".split()
    summary_columns = (
        "start_ms",
        "end_ms",
        "record_count",
        "manifest.total_records",
        "outcome",
    )
    assert collect_sorted_tuples(merged.outcomes(1), *summary_columns) == [
        (0, 260_000, 7, 9, "bridged"),
        (900_000, 900_000, 1, None, "unchanged"),
    ]
    assert collect_sorted_tuples(merged.outcomes(2), *summary_columns)[0] == (
        0,
        300_000,
        8,
        9,
        "extended",
    )


def test_merges_stored_sessions_without_records(spark, tmp_path):
    stored_sessions = [
        {"producer_id": "p", "start_ms": ts_ms, "end_ms": ts_ms, "records": []}
        for ts_ms in (0, 5)
    ]
    merged = MergedSessions(Folder(spark, tmp_path))
    merged.start_from(create_table_df(spark, "stored_sessions", stored_sessions))
    merged.merge(1, create_messages_df(spark, {}))
    assert collect_sorted_tuples(
        merged.outcomes(1), "start_ms", "end_ms", "record_count", "outcome"
    ) == [(0, 5, 0, "bridged")]


def test_rerun_overwrites_only_affected_day_partitions(spark, tmp_path):
    def write_report(*rows):
        daily_counts = [(date(2025, 3, day), count) for day, count in rows]
        return Output(str(tmp_path)).replace_folders(
            "report", spark.createDataFrame(daily_counts, "day DATE, n INT"), ["day"]
        )

    write_report((1, 10), (2, 20))
    assert collect_sorted_tuples(write_report((2, 21), (3, 30)), "day(day)", "n") == [
        (1, 10),
        (2, 21),
        (3, 30),
    ]


def test_write_does_not_overwrite_existing_table(spark, tmp_path):
    Output(str(tmp_path)).write("table", spark.range(1))
    with pytest.raises(AnalysisException, match="already exists"):
        Output(str(tmp_path)).write("table", spark.range(2))
    with pytest.raises(AnalysisException, match="already exists"):
        Output(str(tmp_path)).write_all(other=spark.range(3), table=spark.range(2))
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1
