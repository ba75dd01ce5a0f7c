"""Generators for small edge-case tables. All ids, payloads and corrupted values are synthetic test data.

Gaps between messages cluster at and around each threshold. Timestamps include ties, out-of-order values
and microsecond precision. One hot producer accounts for over a third of the rows, including a burst
at a single instant and a period of continuous traffic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import codecs
from tests.support.codecs import BATCH, MANIFEST, RECORD

HOT_PRODUCER = "busy"
PRODUCERS = ["a", "A", "a ", "", "café", "café", 'x/"|y', "long" * 90]
PAYLOADS = [
    None,
    "",
    "x",
    "x",
    "X",
    "x ",
    "two\nlines",
    '"\\\u0000\u001f',
    "\U0001f4e6é",
    "p" * 200,
    "q" * 17_000,
]
RECORD_GAPS_MS = [
    0,
    0,
    0,
    1,
    5,
    900,
    5_000,
    19_999,
    20_000,
    20_001,
    60_000,
    119_999,
    120_000,
    120_001,
]
MANIFEST_DELAYS_MS = [
    0,
    1,
    10_000,
    20_001,
    40_001,
    120_001,
    130_000,
    130_001,
    239_999,
    240_000,
    240_001,
    599_999,
    600_000,
]

# Chosen so that traffic spans midnight and the backfill cutover.
START_MS = int(datetime(2025, 3, 17, 23, 40, tzinfo=timezone.utc).timestamp()) * 1000

_TIMESTAMP = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_BYTES = pa.binary()
_INT = pa.int32()
_LONG = pa.int64()
_RAW_LOG_SCHEMA = {
    "log_offset": _LONG,
    "topic": _TEXT,
    "log_partition": _INT,
    "log_ts": _TIMESTAMP,
    "arrived_at": _TIMESTAMP,
    "msg_key": _BYTES,
    "msg_value": _BYTES,
    "headers": pa.list_(pa.struct({"header_key": _TEXT, "header_value": _BYTES})),
}
SCHEMAS = {
    "message_log": {
        "seq": _LONG,
        "log_partition": _INT,
        "producer_id": _TEXT,
        "ts": _TIMESTAMP,
        "arrived_at": _TIMESTAMP,
        "kind": _TEXT,
        "body_producer_id": _TEXT,
        "payload": _TEXT,
        "total_records": _INT,
        "created_ms": _LONG,
    },
    "json_log": _RAW_LOG_SCHEMA,
    "proto_log": _RAW_LOG_SCHEMA,
    "batch_requests": {
        "request_id": _LONG,
        "producer_id": _TEXT,
        "record_count": _INT,
        "topic": _TEXT,
        "requested_at": _TIMESTAMP,
    },
    "outbox_records": {
        "record_id": _LONG,
        "producer_id": _TEXT,
        "batch_id": _LONG,
        "line_no": _INT,
        "payload": _TEXT,
        "written_at": _TIMESTAMP,
    },
    "state_lookups": {
        "lookup_id": _LONG,
        "producer_id": _TEXT,
        "store_name": _TEXT,
        "asked_at": _TIMESTAMP,
    },
    "stored_sessions": {
        "producer_id": _TEXT,
        "start_ms": _LONG,
        "end_ms": _LONG,
        "records": pa.list_(
            pa.struct({"ts_ms": _LONG, "seq": _LONG, "payload": _TEXT})
        ),
        "manifest": pa.struct({"total_records": _INT, "created_ms": _LONG}),
    },
    "store_changelog": {
        "log_offset": _LONG,
        "log_partition": _INT,
        "changed_at": _TIMESTAMP,
        "producer_id": _TEXT,
        "start_ms": _LONG,
        "end_ms": _LONG,
        "batch_json": _TEXT,
    },
    "batch_archive": {
        "archive_id": _LONG,
        "producer_id": _TEXT,
        "archived_at": _TIMESTAMP,
        "wire_format": _TEXT,
        "shape": _TEXT,
        "stored_value": _BYTES,
    },
    "schema_versions": {
        "schema_id": _LONG,
        "topic": _TEXT,
        "version_no": _INT,
        "registered_at": _TIMESTAMP,
        "schema_text": _TEXT,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": pa.float64(),
        "props": _TEXT,
    },
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in SCHEMAS as Parquet, leaving omitted tables empty. Input timestamps are in microseconds."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    dice = random.Random(seed)
    messages = message_log(dice)
    json_log = _generate_raw_log(dice, ["json", "json_v1"], _encode_json_entry)
    proto_log = _generate_raw_log(dice, ["proto", "proto_v2"], _encode_proto_entry)
    tables = {
        "message_log": messages,
        "json_log": json_log,
        "proto_log": proto_log,
        "batch_requests": _add_duplicates(dice, _generate_requests(dice)),
        "outbox_records": _add_duplicates(dice, _generate_outbox(dice)),
        "state_lookups": _add_duplicates(
            dice, _generate_lookups(dice, messages, json_log + proto_log)
        ),
        "stored_sessions": _generate_stored_sessions(dice),
        "store_changelog": _add_duplicates(dice, _generate_store_changelog(dice)),
        "batch_archive": _add_duplicates(dice, _generate_archive(dice)),
        "schema_versions": _generate_schema_versions(),
        "events": _add_duplicates(dice, _generate_events(dice)),
    }
    for rows in tables.values():
        dice.shuffle(rows)
    return tables


def message_log(dice: random.Random, batches_each: int = 6) -> list[dict]:
    rows = []
    for index, producer in enumerate([*PRODUCERS, None]):
        rows += _generate_producer_messages(
            dice,
            producer,
            index % 3,
            batches_each,
            RECORD_GAPS_MS,
            MANIFEST_DELAYS_MS,
            START_MS,
        )
    rows += _generate_producer_messages(
        dice,
        HOT_PRODUCER,
        0,
        2 * batches_each,
        RECORD_GAPS_MS,
        MANIFEST_DELAYS_MS,
        START_MS - 1_800_000,
    )
    rows += _generate_producer_messages(
        dice,
        HOT_PRODUCER,
        0,
        3 * batches_each,
        [0, 900, 20_000],
        [0, 1],
        START_MS + 1_400_000,
    )
    rows += _generate_producer_messages(
        dice, HOT_PRODUCER, 0, batches_each, [0], [0], START_MS + 3_600_000
    )
    rows += _generate_producer_messages(
        dice, "before 1970", 1, 2, RECORD_GAPS_MS, MANIFEST_DELAYS_MS, -150_000
    )
    rows += _generate_producer_messages(
        dice,
        "single records",
        2,
        2 * batches_each,
        [0],
        [120_001, 130_000],
        START_MS,
        sizes=[1],
    )

    # Offsets only approximate arrival order and are not unique across partitions.
    rows.sort(
        key=lambda row: row["arrived_at"] // 1000 + dice.choice([0] * 30 + [25_000])
    )
    next_offset = {0: 2**40, 1: 5, 2: 5}
    for row in rows:
        next_offset[row["log_partition"]] += dice.choice([1, 1, 3])
        row["seq"] = next_offset[row["log_partition"]]
    return rows


def _generate_producer_messages(
    dice,
    producer,
    partition,
    num_batches,
    gaps_ms,
    delays_ms,
    now_ms,
    sizes=(1, 1, 2, 2, 3, 4, 6, 9),
) -> list[dict]:
    rows = []

    def append_message(kind: str, event_time_ms: int, **fields) -> None:
        arrival_delay_ms = dice.choice(
            [0] * 25 + [-2_000, 15_000, 41_000, 131_000, 241_000, 900_000]
        )
        body_producer_id = dice.choice([producer] * 12 + [None, "a", " A ", "cafÉ"])
        timestamps = {
            "ts": _to_micros_with_jitter(dice, event_time_ms),
            "arrived_at": _to_micros_with_jitter(
                dice, event_time_ms + arrival_delay_ms
            ),
        }
        id_fields = {
            "producer_id": producer,
            "log_partition": partition,
            "body_producer_id": body_producer_id,
        }
        rows.append({"kind": kind, **timestamps, **id_fields, **fields})

    for _ in range(num_batches):
        size = dice.choice(sizes)
        for _ in range(size):
            now_ms += dice.choice(gaps_ms)
            append_message("data", now_ms, payload=dice.choice(PAYLOADS))
        manifest_fields = {
            "total_records": dice.choice(
                [size] * 8 + [size - 1, size - 1, size + 1, 0, -1, None, 2**31 - 1]
            ),
            "created_ms": dice.choice([now_ms] * 8 + [None, -5]),
        }
        for _ in range(dice.choice([1] * 6 + [0, 2, 3])):
            append_message(
                "manifest",
                now_ms
                + dice.choice(
                    [0] * 20 + delays_ms + [-delay for delay in delays_ms[8:11]]
                ),
                **manifest_fields,
            )
        if dice.random() < 0.1:
            append_message(
                dice.choice(["unknown", "Data"]),
                now_ms + 7,
                payload="noise",
                total_records=size,
            )
        now_ms += dice.choice(delays_ms)
    return rows


def _generate_raw_log(dice, topics, encode) -> list[dict]:
    entries = []
    for topic in topics:
        for index, message in enumerate(message_log(dice, batches_each=4)):
            key = (
                None
                if message["producer_id"] is None
                else message["producer_id"].encode()
            )
            value, headers = encode(dice, topic, message, index)
            is_misrouted = dice.random() < 0.03
            entries.append(
                {
                    "topic": topic,
                    "log_partition": message["log_partition"]
                    + (10 if is_misrouted else 0),
                    "log_offset": message["seq"],
                    "log_ts": message["ts"],
                    "arrived_at": message["arrived_at"],
                    "msg_key": dice.choice([key] * 60 + [b"a\xff", b"a\xfe"]),
                    "msg_value": value,
                    "headers": headers
                    and [
                        {"header_key": name, "header_value": raw}
                        for name, raw in headers
                    ],
                }
            )
    return _add_duplicates(dice, entries)


def _build_typed_json(type_name: str, properties: str) -> bytes:
    return f'{{"@class":"{type_name}",{properties}}}'.encode()


EDGE_CASE_JSON = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b"{}",
    b'{"@class":7}',
    b'{"@class":null}',
    b"[" + _build_typed_json(RECORD, '"payload":"x"') + b"]",
    _build_typed_json(RECORD, '"payload":"x"')[:-2],
    _build_typed_json(RECORD, '"payload":"x"') + b" trailing",
    _build_typed_json(RECORD, '"payload":"x"') + b"]",
    _build_typed_json(RECORD, '"payload":"x"') + b",0",
    _build_typed_json(RECORD, '"payload":"x"') * 2,
    b"\xef\xbb\xbf" + _build_typed_json(RECORD, '"payload":"x"'),
    b"\n\t "
    + _build_typed_json(RECORD, '"payload" : "\\u00e9\\ud83d\\udce6\\/"')
    + b"\r\n",
    _build_typed_json(RECORD, '"payload":"x"').replace(b'"x"', b'"\xff"'),
    _build_typed_json(RECORD, "'payload':'x'"),
    _build_typed_json(RECORD, '"payload":"tab\there"'),
    _build_typed_json(RECORD, '"payload":"x",'),
    _build_typed_json(RECORD, '"other":NaN'),
    _build_typed_json(RECORD, '"other":01'),
    _build_typed_json(RECORD, '"payload":7'),
    _build_typed_json(RECORD, '"payload":{"a":1}'),
    _build_typed_json(RECORD, '"producerId":true'),
    _build_typed_json(RECORD, '"payload":7,"payload":"last"'),
    _build_typed_json(RECORD, '"payload":"first","payload":null'),
    _build_typed_json(
        RECORD, '"Payload":"x","pay\\u006coad":"escaped name","totalRecords":"not mine"'
    ),
    _build_typed_json(RECORD, '"route":{"payload":"inner","a":1,"a":2},"big":1e999'),
    _build_typed_json(MANIFEST, '"payload":7'),
    _build_typed_json(MANIFEST, '"totalRecords":"3"'),
    _build_typed_json(MANIFEST, '"totalRecords":3.0'),
    _build_typed_json(MANIFEST, '"totalRecords":3e0'),
    _build_typed_json(MANIFEST, '"totalRecords":true'),
    _build_typed_json(MANIFEST, '"totalRecords":[3]'),
    _build_typed_json(MANIFEST, '"totalRecords":2147483648'),
    _build_typed_json(
        MANIFEST, '"totalRecords":-2147483648,"creationTimestamp":9223372036854775807'
    ),
    _build_typed_json(MANIFEST, '"creationTimestamp":9223372036854775808'),
    _build_typed_json(BATCH, '"producerId":7'),
    _build_typed_json("example.batch.dtos.", '"payload":"x"'),
    _build_typed_json("example.batch.dtosx.DataRecord", '"payload":"x"'),
    _build_typed_json(" " + RECORD, '"payload":"x"'),
    _build_typed_json(RECORD.upper(), '"payload":"x"'),
]

EDGE_CASE_ENVELOPES = [
    b"",
    b"\x12\x00",
    b"\x0a\x00",
    b"\x0a\x02\x10\x01\x12\x03\x12\x01x",
    b"\x12\x03\x12\x01x\x0a\x02\x10\x01",
    b"\x12\x06\x12\x01x\x0a\x01a",
    b"\x12\x05\x12\x01x\x78\x01\x80\x01\x05",
    b"\x12\x05\x12\x01x",
    b"\x12\x03\x12\x01\xff",
    b"\x0a\x03\x0a\x01\xff\x12\x00",
    b"\x12",
    b"\x00",
]


def _encode_json_entry(dice, _topic, message, index):
    type_name = {"data": RECORD, "manifest": MANIFEST}.get(
        message["kind"], "example.batch.dtos.Heartbeat"
    )
    if index % 6 == 0:
        return EDGE_CASE_JSON[index // 6 % len(EDGE_CASE_JSON)], dice.choice(
            [None, None, [], [("__TypeId__", RECORD.encode())]]
        )
    value = {
        "payload": message.get("payload"),
        "totalRecords": message.get("total_records"),
        "creationTimestamp": message.get("created_ms"),
        "producerId": message["body_producer_id"],
        "@class": type_name,
    }
    type_header = ("__TypeId__", type_name.encode())
    untrusted_header = ("__TypeId__", b"example.tools.\xffOther")
    common_headers = [
        None,
        [],
        [type_header],
        [untrusted_header, type_header],
        [untrusted_header, ("__TypeId__", None)],
        [("__typeid__", b"x")],
    ]
    headers = dice.choice(
        common_headers * 8
        + [
            [type_header, untrusted_header],
            [("__TypeId__", b"")],
            [("__TypeId__", MANIFEST.encode())],
        ]
    )
    return json.dumps(value, ensure_ascii=dice.random() < 0.5).encode(), headers


def _encode_proto_entry(dice, topic, message, index):
    frame_header = codecs.encode_frame_header(topic, dice.choice([1, 1, 1, 7, 300, -2]))
    if index % 20 == 0:
        return (
            dice.choice(
                [
                    None,
                    b"",
                    frame_header[:-1],
                    b"\x01" + frame_header[1:],
                    frame_header[:5] + b"\x01",
                ]
            ),
            None,
        )
    if index % 10 == 0 or message["kind"] not in ("data", "manifest"):
        return (
            frame_header + EDGE_CASE_ENVELOPES[index // 20 % len(EDGE_CASE_ENVELOPES)],
            [],
        )
    return frame_header + codecs.encode_envelope(message), None


def _generate_requests(dice) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "producer_id": dice.choice([*PRODUCERS, None] + [HOT_PRODUCER] * 5),
            "record_count": dice.choice([None, -(2**31), -1, 0, 1, 1, 2, 3, 11, 130]),
            "topic": dice.choice(["json", "proto", "proto_v2", "JSON"]),
            "requested_at": _to_micros_with_jitter(dice, START_MS + dice.randrange(6)),
        }
        for request_id in range(120)
    ]


def _generate_outbox(dice) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "producer_id": dice.choice([*PRODUCERS, None] + [HOT_PRODUCER] * 7),
            "batch_id": (batch_id := dice.choice([None, -1, 0, 1, 1, 1, 2, 3, 2**40])),
            "line_no": dice.choice([None, -3, 0, 1, 2, 3, 2**31 - 1]),
            "payload": dice.choice(PAYLOADS),
            "written_at": _to_micros_with_jitter(
                dice,
                START_MS
                + dice.choice([0, 0, 0, 15_000, 700_000 if batch_id == 0 else 1]),
            ),
        }
        for record_id in range(220)
    ]


def _generate_lookups(dice, messages, entries) -> list[dict]:
    candidates = [("typed", row["producer_id"], row["ts"]) for row in messages] + [
        (row["topic"], codecs.text(row["msg_key"]), row["arrived_at"])
        for row in entries
    ]
    return [
        {
            "lookup_id": lookup_id,
            "producer_id": dice.choice([producer] * 15 + ["nobody"]),
            "store_name": store_name,
            "asked_at": _to_micros_with_jitter(
                dice,
                time_us // 1000 + dice.choice([-1, 0, 0, 50_000, 599_999, 600_000]),
            ),
        }
        for lookup_id, (store_name, producer, time_us) in enumerate(
            dice.sample(candidates, 400)
        )
    ]


def _generate_stored_sessions(dice) -> list[dict]:
    sessions = {}
    for _ in range(90):
        producer = dice.choice([*PRODUCERS, "stored only"] + [HOT_PRODUCER] * 5)
        start_ms = START_MS + 120_000 * dice.randrange(-40, 20) + dice.choice([0, 1])
        end_ms = start_ms + dice.choice([0, 1, 120_000, 240_000, -1])
        records = [
            {
                "ts_ms": min(start_ms + seq, end_ms),
                "seq": seq,
                "payload": dice.choice(PAYLOADS),
            }
            for seq in range(dice.choice([0, 1, 2, 9]))
        ]
        manifests = [
            None,
            None,
            {"total_records": len(records), "created_ms": end_ms},
            {"total_records": -1},
            {},
        ]
        sessions[producer, start_ms, end_ms] = {
            "producer_id": producer,
            "start_ms": start_ms,
            "end_ms": end_ms,
            "records": records + dice.choice([[], [], [], [None]]),
            "manifest": dice.choice(manifests),
        }
    return list(sessions.values())


def _generate_json_values(dice) -> dict[str, list]:
    """Return sample JSON values for each shape: a valid value first, followed by edge cases."""
    record = {
        "@class": RECORD,
        "producerId": dice.choice(PRODUCERS),
        "payload": dice.choice(PAYLOADS),
    }
    manifest = {
        "@class": MANIFEST,
        "producerId": "a",
        "totalRecords": dice.randrange(4),
        "creationTimestamp": START_MS,
    }
    records = [
        record,
        {"@class": RECORD},
        {**record, "payload": 1},
        {**record, "@class": MANIFEST},
    ]
    records += [None, "x", [record]]
    manifests = [
        manifest,
        None,
        {"@class": MANIFEST},
        {**manifest, "totalRecords": 2**31},
        {"totalRecords": 1},
        0,
    ]
    valid_list = [
        "java.util.ArrayList",
        [
            {**record, "payload": dice.choice(PAYLOADS)}
            for _ in range(dice.randrange(4))
        ],
    ]
    lists = [
        valid_list,
        None,
        [],
        valid_list[1],
        valid_list[:1],
        [*valid_list, None],
        ["java.util.LinkedList", []],
        [valid_list[0], None],
    ]
    lists += [
        [valid_list[0], json.dumps(valid_list[1])],
        *([valid_list[0], [record, variant]] for variant in records),
    ]
    batch = {"@class": BATCH, "dataRecordList": valid_list, "metadataRecord": manifest}
    batches = [batch, {"@class": BATCH}, {**batch, "@class": RECORD}, [batch]]
    batches += [{**batch, "dataRecordList": variant} for variant in lists]
    batches += [{**batch, "metadataRecord": variant} for variant in manifests]
    return {"record": records, "manifest": manifests, "list": lists, "batch": batches}


def _generate_store_changelog(dice) -> list[dict]:
    def generate_batch_json() -> str | None:
        batches = _generate_json_values(dice)["batch"]
        valid_json = json.dumps(batches[0])
        return dice.choice(
            [
                None,
                valid_json,
                valid_json,
                valid_json[:-1],
                json.dumps(dice.choice(batches)),
            ]
        )

    return [
        {
            "log_offset": offset,
            "log_partition": partition,
            "changed_at": _to_micros_with_jitter(dice, START_MS - offset),
            "producer_id": PRODUCERS[offset % 5],
            "start_ms": dice.randrange(3),
            "end_ms": dice.randrange(3),
            "batch_json": generate_batch_json(),
        }
        for offset in range(60)
        for partition in range(2)
    ]


def _generate_archive(dice) -> list[dict]:
    values = [
        ("json", "batch", None),
        ("proto", "batch", None),
        ("json", "batch", b"{"),
        ("avro", "batch", b"\x00"),
    ]
    for _ in range(3):
        for shape, variants in _generate_json_values(dice).items():
            values += [
                ("json", shape, json.dumps(variant).encode()) for variant in variants
            ]
            values.append(("json", "other", json.dumps(variants[0]).encode()))
    frame_header = codecs.encode_frame_header("proto", 2)
    for size in [0, 0, 1, 2, 3] * 3:
        manifest = dice.choice([None, ("a", 2, START_MS), ("", 0, 0), ("a", -1, -1)])
        body = codecs.encode_batch(
            [("a", dice.choice(PAYLOADS)) for _ in range(size)], manifest
        )
        values += [
            ("proto", "batch", value)
            for value in (
                frame_header + body,
                frame_header + body[:-1],
                body,
                frame_header[:-1],
            )
        ]
        values.append(("proto", "record", frame_header + body))
        if manifest:
            values += [
                (
                    "proto",
                    "manifest",
                    frame_header + codecs.encode_manifest(*manifest) + suffix,
                )
                for suffix in (b"", b"\x0a")
            ]
    return [
        {
            "archive_id": archive_id,
            "producer_id": dice.choice([*PRODUCERS, None]),
            "archived_at": _to_micros_with_jitter(dice, START_MS),
            "wire_format": wire_format,
            "shape": shape,
            "stored_value": value,
        }
        for archive_id, (wire_format, shape, value) in enumerate(values)
    ]


def _generate_schema_versions() -> list[dict]:
    versions = [
        ("proto", 1, 1),
        ("proto", 7, 2),
        ("proto", 99, 3),
        ("proto_v2", 2**40, 1),
        ("proto_v2", 7, 2),
    ]
    return [
        {
            "topic": topic,
            "schema_id": schema_id,
            "version_no": version_no,
            "registered_at": 0,
            "schema_text": "",
        }
        for topic, schema_id, version_no in versions
    ]


def _generate_events(dice) -> list[dict]:
    half_day_ms = 43_200_000
    return [
        {
            "event_id": dice.randrange(100),
            "ts": dice.choice(
                [None]
                + [
                    _to_micros_with_jitter(
                        dice,
                        half_day_ms * dice.randrange(-20, 20) + dice.choice([0, 1]),
                    )
                ]
                * 9
            ),
            "user_id": dice.choice([None, 1, 1, 1, 2, 3, 4]),
            "event_type": dice.choice([None, "view", "View", "view "]),
            "value": dice.choice(
                [None, float("nan"), float("inf"), float("-inf"), -1.5, 2.25, 8.0]
            ),
        }
        for _ in range(150)
    ]


def _to_micros_with_jitter(dice, time_ms: int) -> int:
    return time_ms * 1000 + dice.choice([0, 1, 500, 999])


def _add_duplicates(dice, rows: list[dict]) -> list[dict]:
    return rows + dice.choices(rows, k=len(rows) // 10)
