"""Tests for job output tables and audits against hand-computed expected results."""

from __future__ import annotations

import pytest

from tests.support.runs import create_session
from tests.support.scripts import (
    FileStreamFixture,
    create_table_df,
    create_messages_df,
    collect_sorted_tuples,
)
from waybill.analysis import audits, recovery, tuning
from waybill.jobs import backfill, conversion, sending, state
from waybill.operators.batches import PART_RECORDS_SETTING, flatten_records
from waybill.operators.formats import JsonFormat, ProtobufFormat
from waybill.sources.output import Output
from waybill.streaming.disorder import LateSessionsJob


@pytest.fixture
def spark(spark):
    """Disable AQE and use two shuffle partitions, as re-planning and empty tasks dominate on tiny tables."""
    return create_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"},
    )


@pytest.fixture
def output(tmp_path):
    return Output(str(tmp_path))


def test_finished_deliveries_contain_records_in_time_order(spark, output):
    deliveries_df = backfill.deliver_finished(
        create_messages_df(spark, {"p": "D2 D0 D1 M3:3 M4:2"}), output
    )
    assert collect_sorted_tuples(
        deliveries_df, "manifest_seq", "records.payload", "records.seq"
    ) == [(4, ["D0", "D1", "D2"], [2, 3, 1])]


def test_writes_every_session_with_records_and_any_matching_manifest(spark, output):
    batches_df = backfill.write_all_batches(
        create_messages_df(spark, {"p": "D1 D0 M2:2 D900 M901:2"}), output
    )
    assert collect_sorted_tuples(
        batches_df, "records.payload", "manifest.created_ms"
    ) == [(["D0", "D1"], 2_000), (["D900"], None)]


def test_purge_orphans_writes_orphaned_and_remaining_records(spark, output):
    tables = backfill.purge_orphans(
        create_messages_df(spark, {"p": "D0 M1:1 D3 D2 D603"}), output
    )
    assert collect_sorted_tuples(
        tables["orphans"], "records.payload", "expired_ms"
    ) == [(["D2", "D3"], 603_000)]
    assert collect_sorted_tuples(tables["store"], "records.payload") == [(["D603"],)]


def test_late_records_are_split_into_kept_and_dropped(spark, output):
    tables = backfill.set_aside_late_records(
        create_messages_df(spark, {"p": "D1000 D880 D760 D500"}), output
    )
    assert collect_sorted_tuples(tables["kept"], "seq", "payload") == [
        (1, "D1000"),
        (2, "D880"),
        (3, "D760"),
    ]
    assert collect_sorted_tuples(tables["dropped"], "payload", "stream_time_ms") == [
        ("D500", 1_000_000)
    ]


def test_late_sessions_job_writes_dropped_records(spark, tmp_path):
    inbox = FileStreamFixture(spark, tmp_path)
    inbox.send("D100 D85 D10")
    job = LateSessionsJob(spark, inbox.output, inbox.checkpoint)
    job.catch_up(inbox.messages)
    assert collect_sorted_tuples(
        job.dropped.read(), "payload", "stream_time_ms", "merged_end_ms"
    ) == [("D10", 100_000, 10_000)]


def test_latest_multipart_session_is_written_as_one_row(spark, output):
    spark.conf.set(PART_RECORDS_SETTING, "2")
    latest_df = state.write_latest(
        create_messages_df(spark, {"p": "D0 D900 D901 D902 D903 D904", "q": "D1"}),
        output,
    )
    expected_payloads = [f"D{ts}" for ts in range(900, 905)]
    assert collect_sorted_tuples(latest_df, "producer_id", "records.payload") == [
        ("p", expected_payloads),
        ("q", ["D1"]),
    ]


@pytest.mark.parametrize("job", [sending.write_manifests, sending.write_framed_log])
def test_outbox_records_with_null_producer_or_batch_id_are_rejected_once(
    spark, output, job
):
    keys = [(1, "p", 1), (2, None, 1), (3, "p", None), (3, "p", None)]
    rows = [
        dict(zip(("record_id", "producer_id", "batch_id"), key), written_at=0)
        for key in keys
    ]
    job(create_table_df(spark, "outbox_records", rows), output)
    rejected_df = spark.read.parquet(output.location_of("rejected"))
    assert collect_sorted_tuples(rejected_df, "record_id", "reason") == [
        (2, "null_producer_id"),
        (3, "null_batch_id"),
    ]


def test_invalid_protobuf_entries_are_quarantined_with_raw_bytes(spark, tmp_path):
    # Deliberately invalid input: the second value has a bad frame header and the third is truncated.
    values = [
        bytes.fromhex(hex_str)
        for hex_str in ("00 00000001 00 1200", "01", "00 00000001 00 1205")
    ] + [None]
    rows = [
        {"topic": "proto", "log_partition": 0, "log_offset": offset, "msg_value": raw}
        for offset, raw in enumerate(values)
    ]
    entries_df = create_table_df(spark, "proto_log", rows)
    wire = ProtobufFormat()
    conversion.ingest_with_status(entries_df, wire, Output(f"{tmp_path}/typed"))
    conversion.migrate(entries_df, wire, wire, Output(f"{tmp_path}/moved"))

    expected = [(1, values[1], "bad_frame"), (2, values[2], "malformed")]
    columns = ("log_offset", "msg_value", "reason")
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/typed/quarantine"), *columns
        )
        == expected
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/moved/quarantine"), *columns
    ) == [*expected, (3, None, "tombstone")]


@pytest.mark.parametrize("wire", [JsonFormat(), ProtobufFormat()])
def test_malformed_archived_value_is_quarantined_with_raw_bytes(spark, output, wire):
    # The value is deliberately truncated.
    row = {
        "archive_id": 7,
        "archived_at": 0,
        "wire_format": wire.name,
        "shape": "batch",
        "stored_value": b'{"@cl',
    }
    conversion.reload(create_table_df(spark, "batch_archive", [row, row]), wire, output)
    assert collect_sorted_tuples(
        spark.read.parquet(output.location_of("quarantine")),
        "archive_id",
        "stored_value",
    ) == [(7, b'{"@cl')]


def test_repair_resent_keeps_first_occurrence_of_each_payload(spark):
    repaired_df = recovery.repair_resent(
        create_messages_df(spark, {"p": "D0 D1 D1 D2 M3:3"})
    )
    assert collect_sorted_tuples(
        repaired_df, "records.seq", "removed_records", "first_removed_seq"
    ) == [([1, 2, 4], 1, 3)]


def test_recover_split_reassembles_stalled_batch_in_order(spark):
    recovered_df = recovery.recover_split(
        create_messages_df(spark, {"p": "D0 D1 D200 M201:3"})
    )
    assert collect_sorted_tuples(flatten_records(recovered_df), "pos", "payload") == [
        (1, "D0"),
        (2, "D1"),
        (3, "D200"),
    ]


def test_audit_flags_delivery_with_records_from_previous_batch_in_same_session(spark):
    audit_df = audits.deliveries_of_foreign_records(
        create_messages_df(spark, {"p": "D0 D1 M2:2 D3 D4 D5 M6:3"})
    )
    assert collect_sorted_tuples(
        audit_df, "manifest_seq", "record_count", "foreign_records", "first_foreign_seq"
    ) == [(7, 3, 2, 1)]


def test_sessions_linked_by_manifests_form_one_connected_component(spark):
    components_df = audits.tangles(
        create_messages_df(spark, {"p": "D0 M200:1 D400 M600:2 D800 D5000 M5001:1"})
    )
    assert collect_sorted_tuples(
        components_df, "manifests", "sessions", "end_ms", "is_balanced"
    ) == [(2, 3, 800_000, True)]


def test_learn_gaps_picks_gap_closest_to_default_that_separates_batches(spark):
    gaps_df = tuning.learn_gaps(
        create_messages_df(spark, {"p": "D0 D10 M11:2 D40 D45 M46:2 D100"})
    )
    assert collect_sorted_tuples(
        gaps_df, "pauses", "boundaries", "gap_seconds", "errors", "default_errors"
    ) == [(4, 2, 29, 0, 2)]
