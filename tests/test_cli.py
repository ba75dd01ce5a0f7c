"""End-to-end tests that chain CLI commands as a deployment would."""

from __future__ import annotations

import sys
from types import SimpleNamespace

import pytest

from tests.support.awkward import START_MS, write_tables
from tests.support.scripts import FileStreamFixture, parse_script, collect_sorted_tuples
from waybill.cli import build_parser, main
from waybill.sources.folders import Folder
from waybill.streaming.delivery import DirectoryReceiver

TEN_RECORDS = [([f"Data {index}" for index in range(10)],)]


def run(command: str) -> None:
    main(command.split())


@pytest.fixture
def home(spark, tmp_path):
    """Return a directory of tables with one complete batch, one short batch, and a stored session just before them."""
    stored_session = {
        "producer_id": "p",
        "start_ms": -5,
        "end_ms": -5,
        "records": [{"ts_ms": -5, "seq": 0, "payload": "S"}],
    }
    return write_tables(
        tmp_path,
        {
            "message_log": parse_script("D0 D1 M2:2 D900 M901:2"),
            "stored_sessions": [stored_session],
        },
    )


@pytest.mark.parametrize(
    "wire, application", [("json", "json-join"), ("proto", "protobuf-join")]
)
def test_requested_records_are_delivered_and_queryable(
    spark, tmp_path, monkeypatch, wire, application
):
    common_fields = {
        "producer_id": "demo",
        "requested_at": START_MS * 1000,
        "asked_at": (START_MS + 1) * 1000,
    }
    tables = {
        "batch_requests": [
            {**common_fields, "request_id": 1, "record_count": 10, "topic": wire}
        ],
        "state_lookups": [{**common_fields, "lookup_id": 1, "store_name": wire}],
    }
    base_dir = write_tables(tmp_path, tables)
    log_args = f"--log {base_dir}/log --format {wire}"
    receiver = DirectoryReceiver(Folder(spark, f"{base_dir}/received"))
    monkeypatch.setitem(sys.modules, "warehouse", SimpleNamespace(receive=receiver))

    run(
        f"send {log_args} --topic {wire} --requests {base_dir}/batch_requests.parquet --rejects {base_dir}/rejects"
    )
    run(
        f"{application} {log_args} --output {base_dir}/live --checkpoint {base_dir}/restart --gap 30 --receiver warehouse:receive"
    )
    run(
        f"store --checkpoint {base_dir}/restart --producers demo nobody --latest --output {base_dir}/held"
    )
    run(
        f"lookup {log_args} --topic {wire} --lookups {base_dir}/state_lookups.parquet --output {base_dir}/asked"
    )
    run(f"ingest {log_args} --output {base_dir}/typed")
    run(
        f"backfill consume --messages {base_dir}/typed/messages --output {base_dir}/past"
    )

    live_df = spark.read.parquet(
        f"{base_dir}/live/{'deliveries' if wire == 'json' else 'notices'}"
    )
    assert collect_sorted_tuples(live_df, "producer_id", "total_records") == [
        ("demo", 10)
    ]
    received = collect_sorted_tuples(
        receiver.held(spark), "manifest.total_records", "size(records)"
    )
    assert received == [(10, 10 if wire == "json" else 0)]
    for table in ("held/sessions", "asked/answers", "past/deliveries"):
        assert (
            collect_sorted_tuples(
                spark.read.parquet(f"{base_dir}/{table}"), "records.payload"
            )
            == TEN_RECORDS
        )


def test_restore_is_deterministic_and_records_offsets(spark, folders, tmp_path):
    changelog_path = f"{folders['sf0.001']}/store_changelog.parquet"
    stores = []
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        run(f"restore --changelog {changelog_path} --output {output_dir}")
        stores.append(
            collect_sorted_tuples(spark.read.parquet(f"{output_dir}/store"), "*")
        )
    assert stores[0] == stores[1] != []
    last_offsets_df = (
        spark.read.parquet(changelog_path).groupBy("log_partition").max("log_offset")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/first/offsets"), "*"
    ) == collect_sorted_tuples(last_offsets_df, "*")


def test_messages_round_trip_through_export_transcode_and_land(spark, home):
    run(
        f"export --messages {home}/message_log.parquet --topics orders --output {home}/json"
    )
    run(f"transcode --log {home}/json/log --to proto --output {home}/proto")
    run(
        f"land --log {home}/proto/log --topics orders --output {home}/landed --checkpoint {home}/restart"
    )
    run(f"ingest --log {home}/landed --format proto --output {home}/typed")
    source_df = spark.read.parquet(f"{home}/message_log.parquet")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{home}/typed/messages"), *source_df.columns
    ) == collect_sorted_tuples(source_df, "*")


@pytest.mark.parametrize("wire", ["json", "proto"])
def test_archive_can_be_reloaded(spark, home, wire):
    run(
        f"archive --sessions {home}/stored_sessions.parquet --format {wire} --output {home}/cold"
    )
    run(f"reload --archive {home}/cold/archive --format {wire} --output {home}/warm")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{home}/warm/messages"), "body_producer_id", "payload"
    ) == [("p", "S")]


def test_merge_is_idempotent_and_rejects_out_of_order_loads(spark, home):
    input_args = f"--sessions {home}/stored_sessions.parquet --messages {home}/message_log.parquet"
    for _ in range(2):
        run(f"merge {input_args} --table {home}/merged --load 2")
    reports_df = spark.read.parquet(f"{home}/merged/reports")
    assert collect_sorted_tuples(reports_df, "outcome", "record_count") == [
        ("extended", 3),
        ("inserted", 1),
    ]
    with pytest.raises(ValueError, match="never applied"):
        run(f"merge {input_args} --table {home}/merged --load 1")


def test_reports_models_and_queries_write_output_tables(spark, home):
    messages_arg = f"--messages {home}/message_log.parquet"
    run(f"report reconcile {messages_arg} --output {home}/reconciled")
    run(f"report rules {messages_arg} --window 1000 --output {home}/compared")
    run(f"train batch-size {messages_arg} --model {home}/model")
    run(f"score batch-size {messages_arg} --model {home}/model --output {home}/scored")
    run(f"query incomplete_batches --tables {home} --output {home}/asked")

    assert collect_sorted_tuples(
        spark.read.parquet(f"{home}/reconciled/report"), "status"
    ) == [("complete",), ("short",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{home}/compared/report"), "final_deliveries"
    ) == [(1,), (1,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{home}/scored/scores"), "expected_total"
    ) == [(2.0,), (2.0,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{home}/asked/incomplete_batches"), "problem"
    ) == [("short",)]


def test_streaming_job_processes_typed_messages(spark, tmp_path):
    stream = FileStreamFixture(spark, tmp_path)
    stream.send("D0 M1:2 D12")
    path_args = f"--messages {stream.location} --output {stream.output} --checkpoint {stream.checkpoint}"
    run(f"stream overdue {path_args} --window 10")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{stream.output}/alerts"), "deadline_ms", "best_count"
    ) == [(11_000, 1)]


@pytest.mark.parametrize(
    "command", ["", "json-join", "stream", "backfill", "report", "train", "query"]
)
def test_help_is_plain_text(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args(f"{command} --help".split())
    assert "`" not in capsys.readouterr().out
