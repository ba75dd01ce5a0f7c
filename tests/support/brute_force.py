"""Brute-force reference implementations over lists of dicts, for results that are hard to express in SQL.

Each reference implementation takes a folder of tables and is named after the query whose expected rows it returns.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import suppress
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from google.protobuf.json_format import MessageToDict, ParseDict
from google.protobuf.message import DecodeError

from tests.support import codecs
from waybill.functions.protobuf_wire import get_message_class
from waybill.queries.wire import LATEST_SCHEMA, RENUMBERED_SCHEMA

time_order_key = itemgetter("ts", "seq")


def table(folder: str, name: str, dedup_keys: tuple[str, ...] = ()) -> list[dict]:
    """Read a table with timestamps as epoch milliseconds, deduplicating on ``dedup_keys`` if given."""
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    columns = {
        field.name: (
            [micros // 1000 for micros in column.cast(pa.int64()).to_pylist()]
            if pa.types.is_timestamp(field.type)
            else column.to_pylist()
        )
        for field, column in zip(arrow_table.schema, arrow_table.columns)
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return (
        list({itemgetter(*dedup_keys)(row): row for row in rows}.values())
        if dedup_keys
        else rows
    )


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def read_keyed_messages(folder: str, clock: str = "ts") -> list[dict]:
    rows = table(folder, "message_log")
    return [{**row, "ts": row[clock]} for row in rows if row["producer_id"] is not None]


def read_decoded_entries(folder: str, log: str) -> list[dict]:
    decode = (
        codecs.decode_json_entry if log == "json_log" else codecs.decode_proto_entry
    )
    return [
        {
            **entry,
            **decode(entry),
            "producer_id": codecs.text(entry["msg_key"]),
            "ts_ms": entry["log_ts"],
        }
        for entry in table(folder, log, ("topic", "log_partition", "log_offset"))
    ]


def read_topic_messages(folder: str, log: str, topic: str) -> list[dict]:
    return [
        {**entry, "seq": entry["log_offset"], "ts": entry["arrived_at"]}
        for entry in read_decoded_entries(folder, log)
        if entry["topic"] == topic
        and entry["status"] == "ok"
        and entry["producer_id"] is not None
    ]


def filter_by_kind(messages: Iterable[dict], kind: str) -> list[dict]:
    return [message for message in messages if message["kind"] == kind]


def split_into_sessions(
    messages: list[dict], gap_ms: int = 120_000, order=time_order_key
) -> list[list[dict]]:
    sessions = []
    for record in sorted(filter_by_kind(messages, "data"), key=order):
        if not sessions or record["ts"] - sessions[-1][-1]["ts"] > gap_ms:
            sessions.append([])
        sessions[-1].append(record)
    return sessions


def join_deliveries(
    messages: list[dict], whole_only: bool = False
) -> Iterator[tuple[dict, list[dict]]]:
    """Yield (manifest, delivered records) pairs for one key under the eager or final completion rule."""
    sessions = split_into_sessions(messages)
    for manifest in filter_by_kind(messages, "manifest"):
        size = manifest["total_records"] or 0
        for session in sessions:
            is_complete = (
                size == len(session) if whole_only else 1 <= size <= len(session)
            )
            if is_complete and abs(session[size - 1]["ts"] - manifest["ts"]) <= 240_000:
                yield manifest, session[:size]


def merge_into_session(
    store: list[list[dict]], record: dict, gap_ms: int
) -> tuple[list[dict], list, list]:
    """Return the record's merged session, the overlapping sessions it replaces, and the unaffected sessions."""
    overlapping, others = [], []
    for session in store:
        (
            overlapping
            if session[0]["ts"] - gap_ms <= record["ts"] <= session[-1]["ts"] + gap_ms
            else others
        ).append(session)
    return (
        sorted(
            [record, *(row for session in overlapping for row in session)],
            key=time_order_key,
        ),
        overlapping,
        others,
    )


def consume(
    messages: list[dict], order=itemgetter("seq")
) -> tuple[list[tuple[dict, list]], list[list[dict]]]:
    """Return one key's manifests with their candidate sessions (oldest first), and the undelivered sessions."""
    store, checks = [], []
    for message in sorted(messages, key=order):
        if message["kind"] == "data":
            session, _, others = merge_into_session(store, message, 20_000)
            store = sorted([session, *others], key=lambda records: records[0]["ts"])
        elif message["kind"] == "manifest":
            candidates = [
                session
                for session in store
                if message["ts"] - session[-1]["ts"] < 600_000
            ]
            checks.append((message, candidates))
            delivered_ids = {
                id(session)
                for session in candidates
                if len(session) == message["total_records"]
            }
            store = [session for session in store if id(session) not in delivered_ids]
    return checks, store


def split_late_records(
    folder: str, gap_ms: int, close_ms: int
) -> tuple[list[list[dict]], list[dict]]:
    """Return the sessions built from accepted records, and the records dropped as late."""
    records = filter_by_kind(read_keyed_messages(folder), "data")
    for partition in group_rows(records, "log_partition").values():
        stream_time_ms = float("-inf")
        for _, offset_records in sorted(group_rows(partition, "seq").items()):
            stream_time_ms = max(
                stream_time_ms, *(record["ts"] for record in offset_records)
            )
            for record in offset_records:
                record["stream_time_ms"] = stream_time_ms
    sessions, dropped = [], []
    for producer_records in group_rows(records, "producer_id").values():
        store = []
        for record in sorted(producer_records, key=itemgetter("seq")):
            session, _, others = merge_into_session(store, record, gap_ms)
            if record["stream_time_ms"] - session[-1]["ts"] > close_ms:
                dropped.append(
                    {
                        **record,
                        "ts_ms": record["ts"],
                        "merged_end_ms": session[-1]["ts"],
                    }
                )
            else:
                store = [session, *others]
        sessions += store
    return sessions, dropped


def summary(session: list[dict]) -> dict:
    first, last = session[0], session[-1]
    return {
        "producer_id": first["producer_id"],
        "start_ms": first["ts"],
        "end_ms": last["ts"],
        "first_seq": first["seq"],
        "first_offset": first["seq"],
        "last_offset": last["seq"],
        "record_count": len(session),
    }


def about(manifest: dict) -> dict:
    return {
        **manifest,
        "manifest_seq": manifest["seq"],
        "manifest_offset": manifest["seq"],
        "manifest_ms": manifest["ts"],
        "total_records": manifest["total_records"] or 0,
    }


def _read_messages_by_producer(folder: str, clock: str = "ts") -> Iterable[list[dict]]:
    return group_rows(read_keyed_messages(folder, clock), "producer_id").values()


def _iter_streaming_deliveries(
    folder: str, log: str, topic: str
) -> Iterator[tuple[dict, list[dict]]]:
    for messages in group_rows(
        read_topic_messages(folder, log, topic), "log_partition", "producer_id"
    ).values():
        for manifest, records in join_deliveries(messages):
            latency_ms = max(manifest["ts"], records[-1]["ts"]) - manifest["created_ms"]
            yield {
                **about(manifest),
                **summary(records),
                "latency_ms": latency_ms,
            }, records


def json_join_job(folder):
    for delivery, records in _iter_streaming_deliveries(folder, "json_log", "json"):
        for pos, record in enumerate(records, 1):
            yield {
                **delivery,
                "pos": pos,
                "record_offset": record["seq"],
                "payload": record["payload"],
            }


def stream_join_with_lagging_partitions(folder):
    return [
        {**row, "completed_ms": max(row["manifest_ms"], row["end_ms"])}
        for row in json_join_job(folder)
    ]


def request_to_delivery_job(folder):
    for topic in ("json", "proto"):
        produced = [
            {**message, "ts": message["requested_at"]}
            for message in build_requested_messages(folder, topic)
        ]
        for messages in group_rows(produced, "producer_id").values():
            matches_by_seq = defaultdict(list)
            for manifest, records in join_deliveries(messages):
                matches_by_seq[manifest["seq"]].append(
                    {record["request_id"] for record in records}
                    == {manifest["request_id"]}
                )
            for manifest in filter_by_kind(messages, "manifest"):
                request_matches = matches_by_seq[manifest["seq"]]
                outcome = (
                    "delivered"
                    if any(request_matches)
                    else "wrong_records" if request_matches else "undelivered"
                )
                yield {
                    **manifest,
                    "deliveries": len(request_matches),
                    "outcome": outcome,
                }


def live_store_lookup_job(folder):
    lookups = [
        row
        for row in table(folder, "state_lookups", ("lookup_id",))
        if row["store_name"] == "proto"
    ]
    records = filter_by_kind(read_topic_messages(folder, "proto_log", "proto"), "data")
    for snapshot_name, cutoff_ms in (
        ("midway", 1_742_256_300_000),
        ("end", float("inf")),
    ):
        sessions_by_producer = defaultdict(list)
        for partition in group_rows(
            (record for record in records if record["ts"] <= cutoff_ms), "log_partition"
        ).values():
            stream_time_ms = max(record["ts"] for record in partition)
            for producer, rows in group_rows(partition, "producer_id").items():
                sessions_by_producer[producer] += [
                    session
                    for session in split_into_sessions(rows)
                    if stream_time_ms - session[-1]["ts"] < 600_000
                ]
        for lookup in lookups:
            sessions = sessions_by_producer[lookup["producer_id"]]
            session = max(
                sessions,
                key=lambda candidate: (
                    candidate[-1]["ts"],
                    -candidate[-1]["log_partition"],
                ),
                default=[],
            )
            if not session:
                yield {
                    **lookup,
                    "moment": snapshot_name,
                    "pos": 0,
                    "payload": None,
                    "start_ms": None,
                    "end_ms": None,
                }
            for pos, record in enumerate(session, 1):
                yield {
                    **lookup,
                    **summary(session),
                    "moment": snapshot_name,
                    "pos": pos,
                    "payload": record["payload"],
                }


def join_with_grace(messages: list[dict]) -> Iterator[dict]:
    """Yield delivered records, processing keyed messages in offset order with send time as event time."""
    for partition in group_rows(messages, "log_partition").values():
        stream_time_ms, stores, snapshots, manifests = (
            float("-inf"),
            defaultdict(list),
            defaultdict(list),
            defaultdict(list),
        )
        for _, offset_messages in sorted(group_rows(partition, "seq").items()):
            stream_time_ms = max(
                [
                    stream_time_ms,
                    *(
                        record["ts"]
                        for record in filter_by_kind(offset_messages, "data")
                    ),
                ]
            )
            for message in offset_messages:
                key, candidates = message["producer_id"], []
                if message["kind"] == "manifest":
                    manifests[key].append(message)
                    candidates = [
                        (message, *snapshot)
                        for snapshot in snapshots[key]
                        if stream_time_ms - snapshot[1][-1]["ts"] <= 240_000
                    ]
                elif message["kind"] == "data":
                    active_sessions = [
                        session
                        for session in stores[key]
                        if stream_time_ms - session[-1]["ts"] < 600_000
                    ]
                    session, _, others = merge_into_session(
                        active_sessions, message, 120_000
                    )
                    if stream_time_ms - session[-1]["ts"] <= 130_000:
                        stores[key] = [session, *others]
                        snapshots[key].append((message["seq"], session))
                        active_manifests = [
                            manifest
                            for manifest in manifests[key]
                            if stream_time_ms - manifest["ts"] <= 240_000
                        ]
                        candidates = [
                            (manifest, message["seq"], session)
                            for manifest in active_manifests
                        ]
                for manifest, snapshot_seq, session in candidates:
                    if (
                        len(session) == manifest["total_records"]
                        and abs(session[-1]["ts"] - manifest["ts"]) <= 240_000
                    ):
                        delivery = {
                            "manifest_seq": manifest["seq"],
                            "snapshot_seq": snapshot_seq,
                        }
                        delivery["total_records"] = len(session)
                        yield from (
                            {**record, **delivery, "pos": pos}
                            for pos, record in enumerate(session, 1)
                        )


def stream_join_with_grace(folder):
    return join_with_grace(read_keyed_messages(folder))


def protobuf_join_job(folder):
    return [
        delivery
        for delivery, _ in _iter_streaming_deliveries(folder, "proto_log", "proto")
    ]


def json_consume_job(folder):
    no_data_fields = {
        "session_no": 0,
        "status": "no_data",
        "first_offset": None,
        "last_offset": None,
        "record_count": 0,
    }
    for messages in group_rows(
        read_topic_messages(folder, "json_log", "json_v1"),
        "log_partition",
        "producer_id",
    ).values():
        for manifest, candidates in consume(messages, time_order_key)[0]:
            if not candidates:
                yield {**about(manifest), **no_data_fields, "latency_ms": None}
            for session_no, session in enumerate(candidates, 1):
                status_fields = {"status": "incomplete", "latency_ms": None}
                if len(session) == manifest["total_records"]:
                    status_fields = {
                        "status": "complete",
                        "latency_ms": manifest["ts"] - manifest["created_ms"],
                    }
                yield {
                    **about(manifest),
                    **summary(session),
                    **status_fields,
                    "session_no": session_no,
                }


def consume_and_forward_job(folder):
    for messages in group_rows(
        read_topic_messages(folder, "json_log", "json_v1"),
        "log_partition",
        "producer_id",
    ).values():
        for manifest, sessions in consume(messages, time_order_key)[0]:
            for session in (
                session
                for session in sessions
                if len(session) == manifest["total_records"]
            ):
                for pos, record in enumerate(session, 1):
                    yield {
                        **about(manifest),
                        "pos": pos,
                        "record_offset": record["seq"],
                        "payload": record["payload"],
                    }


def _answer_state_lookups(folder: str, log: str, topic: str):
    messages = group_rows(read_topic_messages(folder, log, topic), "producer_id")
    for lookup in table(folder, "state_lookups", ("lookup_id",)):
        if lookup["store_name"] != topic:
            continue
        visible_messages = [
            message
            for message in messages[lookup["producer_id"]]
            if message["ts"] <= lookup["asked_at"]
        ]
        sessions = split_into_sessions(
            visible_messages, order=itemgetter("ts", "log_partition", "seq")
        )
        if sessions and lookup["asked_at"] - sessions[-1][-1]["ts"] < 600_000:
            for pos, record in enumerate(sessions[-1], 1):
                yield {
                    **lookup,
                    **summary(sessions[-1]),
                    "pos": pos,
                    "payload": record["payload"],
                }
        else:
            yield {
                **lookup,
                "pos": 0,
                "payload": None,
                "start_ms": None,
                "end_ms": None,
            }


def json_state_query_job(folder):
    return _answer_state_lookups(folder, "json_log", "json")


def protobuf_state_query_job(folder):
    return _answer_state_lookups(folder, "proto_log", "proto")


def build_requested_messages(folder: str, topic: str) -> Iterator[dict]:
    seq_by_producer = Counter()
    requests = table(folder, "batch_requests", ("request_id",))
    for request in sorted(requests, key=itemgetter("requested_at", "request_id")):
        producer, count = request["producer_id"], request["record_count"]
        if request["topic"] != topic or producer is None or count is None:
            continue
        base_row = {
            **request,
            "body_producer_id": producer,
            "payload": None,
            "total_records": None,
            "created_ms": None,
        }
        records = [
            {"kind": "data", "type_name": codecs.RECORD, "payload": f"Data {index}"}
            for index in range(count)
        ]
        manifest_fields = {
            "total_records": count,
            "created_ms": request["requested_at"],
            "type_name": codecs.MANIFEST,
        }
        for fields in [*records, {"kind": "manifest", **manifest_fields}]:
            seq_by_producer[producer] += 1
            yield {**base_row, **fields, "seq": seq_by_producer[producer]}


def _with_protobuf_hex(message: dict, topic: str, schema_id: int = 1) -> dict:
    return {
        **message,
        "value_hex": (
            codecs.encode_frame_header(topic, schema_id)
            + codecs.encode_envelope(message)
        ).hex(),
    }


def _with_json(message: dict) -> dict:
    if message["kind"] == "data":
        body = {"@class": codecs.RECORD, "payload": message["payload"]}
    else:
        manifest_fields = {
            "totalRecords": message["total_records"] or 0,
            "creationTimestamp": message["created_ms"] or 0,
        }
        body = {"@class": codecs.MANIFEST, **manifest_fields}
    return {
        **message,
        "type_name": body["@class"],
        "value_json": {**body, "producerId": message["body_producer_id"]},
        "payload": body.get("payload"),
        "total_records": body.get("totalRecords"),
        "created_ms": body.get("creationTimestamp"),
    }


def produce_json_job(folder):
    return map(_with_json, build_requested_messages(folder, "json"))


def produce_protobuf_job(folder):
    return [
        _with_protobuf_hex(message, "proto")
        for message in build_requested_messages(folder, "proto")
    ]


def produce_protobuf_v2_job(folder):
    first_versions = group_rows(
        table(folder, "schema_versions"), "topic", "version_no"
    )["proto_v2", 1]
    schema_id = min((version["schema_id"] for version in first_versions), default=1)
    return [
        _with_protobuf_hex(message, "proto_v2", schema_id)
        for message in build_requested_messages(folder, "proto_v2")
    ]


def export_json_messages(folder):
    return [
        _with_json(message)
        for message in read_keyed_messages(folder)
        if message["kind"] in ("data", "manifest")
    ]


def export_protobuf_messages(folder):
    messages = [
        message
        for message in read_keyed_messages(folder)
        if message["kind"] in ("data", "manifest")
    ]
    return [
        {**_with_protobuf_hex(message, topic), "topic": topic}
        for topic in ("proto", "proto_v2")
        for message in messages
    ]


def ingest_json_messages(folder):
    return [
        entry
        for entry in read_decoded_entries(folder, "json_log")
        if entry["status"] == "ok"
    ]


def ingest_trusted_types(folder):
    for entry in read_decoded_entries(folder, "json_log"):
        if entry["status"] not in ("ok", "tombstone"):
            yield {
                **entry,
                "reason": entry["status"],
                "value_bytes": len(entry["msg_value"]),
            }


def ingest_protobuf_messages(folder):
    return read_decoded_entries(folder, "proto_log")


def migrate_protobuf_schema(folder):
    source_cls, target_cls = (
        get_message_class("Envelope", schema)
        for schema in (LATEST_SCHEMA, RENUMBERED_SCHEMA)
    )
    for entry in (
        entry
        for entry in read_decoded_entries(folder, "proto_log")
        if entry["status"] == "ok"
    ):
        header = codecs.encode_frame_header(entry["topic"], 500)
        with suppress(DecodeError):
            migrated = ParseDict(
                MessageToDict(source_cls.FromString(entry["msg_value"][len(header) :])),
                target_cls(),
            )
            yield {
                **entry,
                "value_hex": (header + migrated.SerializeToString()).hex(),
                "encoding": migrated.data.encoding if entry["kind"] == "data" else None,
                "attempt": (
                    migrated.metadata.attempt if entry["kind"] == "manifest" else None
                ),
            }


def route_by_presence(folder):
    keyed_entries = [
        entry
        for entry in read_decoded_entries(folder, "proto_log")
        if entry["producer_id"] is not None
    ]
    return [
        {**entry, "branch": entry["kind"]}
        for entry in keyed_entries
        if entry["kind"] in ("data", "manifest")
    ]


def transcode_json_to_protobuf(folder):
    for entry in read_decoded_entries(folder, "json_log"):
        if entry["kind"] in ("data", "manifest"):
            transcoded = _with_protobuf_hex(entry, "proto")
            string_values = [
                entry["body_producer_id"],
                entry["payload"] if entry["kind"] == "data" else "",
            ]
            sizes = {
                "json_bytes": len(entry["msg_value"]),
                "proto_bytes": len(transcoded["value_hex"]) // 2,
            }
            yield {**transcoded, **sizes, "lost_null": None in string_values}


def halt_on_bad_record(folder):
    for log, valid_statuses in (
        ("json_log", ("ok", "tombstone")),
        ("proto_log", ("ok",)),
    ):
        for entries in group_rows(
            read_decoded_entries(folder, log), "topic", "log_partition"
        ).values():
            entries.sort(key=itemgetter("log_offset"))
            bad_indices = [
                index
                for index, entry in enumerate(entries)
                if entry["status"] not in valid_statuses
            ]
            blocked = entries[bad_indices[0] :] if bad_indices else []
            yield {
                **entries[0],
                "source_table": log,
                "stop_offset": blocked[0]["log_offset"] if bad_indices else None,
                "reason": blocked[0]["status"] if bad_indices else None,
                "passed_entries": len(entries) - len(blocked),
                "blocked_entries": len(blocked),
                "blocked_producers": len(
                    {entry["msg_key"] for entry in blocked} - {None}
                ),
                "bad_entries": len(bad_indices),
            }


def _iter_archivable_sessions(folder: str) -> Iterator[tuple[dict, list, tuple | None]]:
    for session in table(folder, "stored_sessions"):
        raw_manifest = session["manifest"]
        manifest = raw_manifest and (
            session["producer_id"],
            raw_manifest["total_records"] or 0,
            raw_manifest["created_ms"] or 0,
        )
        payloads = [record and record["payload"] for record in session["records"]]
        yield {**session, "record_count": len(payloads)}, payloads, manifest


def archive_batches_json(folder):
    for session, payloads, manifest in _iter_archivable_sessions(folder):
        json_records = [
            {
                "@class": codecs.RECORD,
                "producerId": session["producer_id"],
                "payload": payload,
            }
            for payload in payloads
        ]
        manifest_fields = manifest and dict(
            zip(("producerId", "totalRecords", "creationTimestamp"), manifest)
        )
        yield {
            **session,
            "batch_json": {
                "@class": codecs.BATCH,
                "dataRecordList": ["java.util.ArrayList", json_records],
                "metadataRecord": manifest_fields
                and {"@class": codecs.MANIFEST, **manifest_fields},
            },
            "payload_bytes": sum(len((payload or "").encode()) for payload in payloads),
            "last_payload": payloads[-1] if payloads else None,
            "total_records": manifest and manifest[1],
            "created_ms": manifest and manifest[2],
        }


def archive_batches_protobuf(folder):
    for session, payloads, manifest in _iter_archivable_sessions(folder):
        body = codecs.encode_batch(
            [(session["producer_id"], payload) for payload in payloads], manifest
        )
        yield {
            **session,
            "value_hex": (codecs.encode_frame_header("proto", 2) + body).hex(),
        }


def _read_archived_batches(folder: str) -> Iterator[tuple[dict, tuple | None]]:
    for row in table(folder, "batch_archive", ("archive_id",)):
        yield row, codecs.decode_archived(
            row["wire_format"], row["shape"], row["stored_value"]
        )


def _reload_batches(folder: str, wire_format: str) -> Iterator[dict]:
    manifest_fields = ("body_producer_id", "total_records", "created_ms")
    for row, batch in _read_archived_batches(folder):
        if row["wire_format"] != wire_format:
            continue
        base_row = {**row, "pos": 0, "payload": None, **dict.fromkeys(manifest_fields)}
        records, manifest = batch or ([], None)
        if batch is None:
            yield {**base_row, "kind": "rejected"}
        if manifest:
            yield {
                **base_row,
                "kind": "manifest",
                **dict(zip(manifest_fields, manifest)),
            }
        for pos, (body_producer_id, payload) in enumerate(records, 1):
            yield {
                **base_row,
                "kind": "data",
                "pos": pos,
                "body_producer_id": body_producer_id,
                "payload": payload,
            }


def reload_batches_json(folder):
    return _reload_batches(folder, "json")


def reload_batches_protobuf(folder):
    return _reload_batches(folder, "proto")


def verify_archived_batches(folder):
    for row, batch in _read_archived_batches(folder):
        if row["shape"] != "batch":
            continue
        actual_count = batch and len(batch[0])
        expected_count = batch and batch[1] and batch[1][1]
        if expected_count is None:
            status = "unreadable" if batch is None else "no_manifest"
        else:
            status = (
                "complete"
                if actual_count == expected_count
                else "short" if actual_count < expected_count else "over"
            )
        yield {
            **row,
            "status": status,
            "record_count": actual_count,
            "total_records": expected_count,
        }


def rebuild_sessions(folder):
    for changes in group_rows(
        table(folder, "store_changelog"), "producer_id", "start_ms", "end_ms"
    ).values():
        latest_change = max(changes, key=itemgetter("log_offset", "log_partition"))
        if latest_change["batch_json"] is not None:
            batch = codecs.decode_archived(
                "json", "batch", latest_change["batch_json"].encode()
            )
            payloads = [payload for _, payload in batch[0]] if batch else []
            yield {
                **latest_change,
                "status": "ok" if batch else "corrupt",
                "record_count": batch and len(payloads),
                "first_payload": payloads[0] if payloads else None,
                "last_payload": payloads[-1] if payloads else None,
            }


def drop_late_records(folder):
    return split_late_records(folder, 120_000, 130_000)[1]


def stream_late_sessions(folder):
    for session in split_late_records(folder, 20_000, 40_000)[0]:
        yield {
            **summary(session),
            "late_records": sum(
                record["ts"] < record["stream_time_ms"] for record in session
            ),
        }


def stream_session_changelog(folder):
    get_bounds = itemgetter("start_ms", "end_ms")
    for messages in _read_messages_by_producer(folder):
        store = []
        for record in sorted(filter_by_kind(messages, "data"), key=itemgetter("seq")):
            session, overlapping, others = merge_into_session(store, record, 120_000)
            store = [session, *others]
            yield {**summary(session), "seq": record["seq"], "change_kind": "put"}
            for old_summary in map(summary, overlapping):
                if get_bounds(old_summary) != get_bounds(summary(session)):
                    yield {
                        **old_summary,
                        "seq": record["seq"],
                        "change_kind": "delete",
                        "record_count": None,
                    }


def _iter_manifest_checks(folder: str) -> Iterator[tuple[dict, list[dict]]]:
    for messages in _read_messages_by_producer(folder):
        for manifest, candidates in consume(messages)[0]:
            for session in candidates:
                yield {**about(manifest), **summary(session)}, session


def consume_on_manifest(folder):
    for check, session in _iter_manifest_checks(folder):
        if check["record_count"] == check["total_records"]:
            for pos, record in enumerate(session, 1):
                yield {
                    **check,
                    "pos": pos,
                    "seq": record["seq"],
                    "payload": record["payload"],
                }


def incomplete_batches(folder):
    for check, _ in _iter_manifest_checks(folder):
        if check["record_count"] != check["total_records"]:
            yield {
                **check,
                "problem": (
                    "short"
                    if check["record_count"] < check["total_records"]
                    else "over"
                ),
            }


def manifests_without_data(folder):
    for messages in _read_messages_by_producer(folder):
        delivered_seqs, sent_seqs = set(), [
            record["seq"] for record in filter_by_kind(messages, "data")
        ]
        for manifest, candidates in consume(messages)[0]:
            if not candidates:
                last_seq = max(
                    (seq for seq in sent_seqs if seq < manifest["seq"]), default=None
                )
                reason = (
                    "nothing_sent"
                    if last_seq is None
                    else (
                        "already_delivered" if last_seq in delivered_seqs else "expired"
                    )
                )
                yield {**about(manifest), "reason": reason}
            for session in candidates:
                if len(session) == manifest["total_records"]:
                    delivered_seqs.update(record["seq"] for record in session)


def expire_orphan_sessions(folder):
    now_ms = max((row["ts"] for row in table(folder, "message_log")), default=None)
    for messages in _read_messages_by_producer(folder):
        for undelivered in map(summary, consume(messages)[1]):
            if now_ms - undelivered["end_ms"] >= 600_000:
                yield {**undelivered, "expired_ms": undelivered["end_ms"] + 600_000}


def stream_consume_with_expiry(folder):
    now_ms = max(
        (row["arrived_at"] for row in table(folder, "message_log")), default=None
    )
    for messages in _read_messages_by_producer(folder, "arrived_at"):
        checks, store = consume(messages, time_order_key)
        for manifest, candidates in checks:
            for session in candidates:
                if len(session) == manifest["total_records"]:
                    yield {
                        **about(manifest),
                        **summary(session),
                        "outcome": "delivered",
                        "left_ms": manifest["ts"],
                    }
        for undelivered in map(summary, store):
            expiry_ms = undelivered["end_ms"] + 600_000
            outcome, evicted_ms = (
                ("expired", expiry_ms) if expiry_ms <= now_ms else ("pending", None)
            )
            yield {
                **undelivered,
                "outcome": outcome,
                "manifest_seq": None,
                "left_ms": evicted_ms,
            }


def compare_completion_rules(folder):
    for messages in _read_messages_by_producer(folder):
        eager_counts = Counter(
            manifest["seq"] for manifest, _ in join_deliveries(messages)
        )
        final_counts = Counter(
            manifest["seq"]
            for manifest, _ in join_deliveries(messages, whole_only=True)
        )
        for manifest, candidates in consume(messages)[0]:
            counts = {
                "eager_deliveries": eager_counts[manifest["seq"]],
                "final_deliveries": final_counts[manifest["seq"]],
                "consume_deliveries": sum(
                    len(session) == manifest["total_records"] for session in candidates
                ),
            }
            yield {
                **about(manifest),
                **counts,
                "rules_agree": len(set(counts.values())) == 1,
            }


def match_one_to_one(folder):
    for messages in _read_messages_by_producer(folder):
        matches = [
            {
                **about(manifest),
                **summary(session),
                "distance_ms": abs(manifest["ts"] - session[-1]["ts"]),
            }
            for manifest, session in join_deliveries(messages, whole_only=True)
        ]
        accepted = []
        for match in sorted(
            matches, key=itemgetter("distance_ms", "manifest_seq", "start_ms")
        ):
            if not any(
                match[key] == other[key]
                for other in accepted
                for key in ("manifest_seq", "start_ms")
            ):
                accepted.append(match)
        yield from accepted
