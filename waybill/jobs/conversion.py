"""Jobs that convert between raw logs, typed tables and archives. Undecodable input is written to ``quarantine``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waybill.operators import archives, routing
from waybill.operators.archives import STORE_KEY
from waybill.operators.formats import (
    RAW_COLUMNS,
    JsonFormat,
    ProtobufFormat,
    WireFormat,
    get_accepted_messages,
    deduplicate_entries,
    get_rejected_entries,
)
from waybill.plans.staging import cached
from waybill.sources.output import Output


def ingest(entries: DataFrame, wire: WireFormat, output: Output) -> DataFrame:
    """Decode a raw log and write its valid entries to the typed ``messages`` table."""
    with _decode_and_quarantine(entries, wire, output) as decoded:
        return output.write("messages", get_accepted_messages(decoded))


def ingest_with_status(
    entries: DataFrame, wire: WireFormat, output: Output
) -> DataFrame:
    """Write ``messages`` with one row per entry, valid or not, so that every offset is accounted for."""
    with _decode_and_quarantine(entries, wire, output) as decoded:
        return output.write("messages", decoded.drop("msg_key", "msg_value", "headers"))


def quarantine_invalid_entries(
    entries: DataFrame, wire: WireFormat, output: Output
) -> DataFrame:
    """Write only ``quarantine``. Deduplication runs last, so only rejected entries are shuffled."""
    return output.write(
        "quarantine", deduplicate_entries(get_rejected_entries(wire.decode(entries)))
    )


def export(
    message_log: DataFrame, wire: WireFormat, topics: Sequence[str], output: Output
) -> DataFrame:
    """Encode keyed data records and manifests for each of ``topics`` and write the raw ``log``, partitioned by topic."""
    entries = wire.encode(
        routing.filter_keyed_messages(message_log), topics
    ).withColumnsRenamed({"seq": "log_offset", "ts": "log_ts"})
    return _write_log(entries.select(*RAW_COLUMNS, "kind"), output)


def transcode(
    entries: DataFrame,
    source_format: WireFormat,
    target_format: WireFormat,
    output: Output,
) -> DataFrame:
    """Re-encode a raw log's data records and manifests in another wire format and write them to ``log``.

    Keys, partitions, offsets and timestamps are preserved. Each entry also gets ``kind``, ``source_bytes``
    and a ``had_null_text`` flag, since Protobuf cannot distinguish null from an empty string.
    """
    with _decode_and_quarantine(entries, source_format, output) as decoded:
        messages = decoded.filter("kind IN ('data', 'manifest')").selectExpr(
            "*",
            "msg_key AS source_key",
            "bigint(length(msg_value)) AS source_bytes",
            "body_producer_id IS NULL OR (kind = 'data' AND payload IS NULL) AS had_null_text",
        )
        encoded = target_format.encode(messages).withColumn(
            "msg_key", col("source_key")
        )
        return _write_log(
            encoded.select(*RAW_COLUMNS, "kind", "source_bytes", "had_null_text"),
            output,
        )


def migrate(
    entries: DataFrame,
    source_format: ProtobufFormat,
    target_format: ProtobufFormat,
    output: Output,
) -> DataFrame:
    """Rewrite a Protobuf log to ``log`` with another schema, preserving keys, partitions, offsets and timestamps.

    Every nested message is retained, even if empty, with the fields common to both schemas. Entries without a
    valid envelope, including tombstones, are written to ``quarantine``.
    """
    with cached(
        source_format.open_envelopes(deduplicate_entries(entries))
    ) as envelopes:
        output.write(
            "quarantine",
            envelopes.filter("status != 'ok'").selectExpr(
                *RAW_COLUMNS, "status AS reason"
            ),
        )
        return _write_log(
            target_format.seal_envelopes(envelopes.filter("status = 'ok'")).select(
                *RAW_COLUMNS
            ),
            output,
        )


def route(
    messages: DataFrame,
    output: Output,
    common_columns: Sequence[str] = ("producer_id", "seq", "ts_ms"),
) -> dict[str, DataFrame]:
    """Split messages into ``data`` and ``manifest`` tables, each with ``common_columns`` and its kind-specific fields."""
    fields_by_kind = {
        "data": ["payload"],
        "manifest": [
            "coalesce(total_records, 0) AS total_records",
            "coalesce(created_ms, 0) AS created_ms",
        ],
    }
    branches = routing.split(
        routing.filter_keyed_messages(messages),
        {kind: col("kind") == kind for kind in fields_by_kind},
    )
    return output.write_all(
        **{
            kind: df.selectExpr(*common_columns, *fields_by_kind[kind])
            for kind, df in branches.items()
        }
    )


def archive(stored_sessions: DataFrame, wire: WireFormat, output: Output) -> DataFrame:
    """Write ``archive`` with one serialized value per stored session."""
    return output.write("archive", archives.archive_sessions(stored_sessions, wire))


def reload(batch_archive: DataFrame, wire: WireFormat, output: Output) -> DataFrame:
    """Decode the archived values of one wire format and flatten them into the ``messages`` table."""
    with cached(archives.read_archive(batch_archive, wire)) as decoded:
        output.write("quarantine", decoded.filter("batch IS NULL").drop("batch"))
        return output.write("messages", archives.flatten_archived_messages(decoded))


def restore_store(
    store_changelog: DataFrame, output: Output, wire: JsonFormat = JsonFormat()
) -> tuple[DataFrame, DataFrame]:
    """Rebuild a session store using only its changelog; return the ``store`` and ``quarantine`` tables.

    ``offsets`` holds the last restored offset per partition. It is written last and serves as a completion marker.
    """
    with cached(archives.compact_changelog(store_changelog, wire)) as compacted:
        restored = compacted.filter("batch IS NOT NULL").select(
            *STORE_KEY, "batch.records", "batch.manifest"
        )
        store = output.write("store", restored, sorted_by=STORE_KEY)
        quarantine = output.write(
            "quarantine", compacted.filter("batch IS NULL").drop("batch")
        )
    output.write(
        "offsets",
        store_changelog.groupBy("log_partition").agg(
            F.max("log_offset").alias("last_offset")
        ),
    )
    return store, quarantine


@contextmanager
def _decode_and_quarantine(
    entries: DataFrame, wire: WireFormat, output: Output
) -> Iterator[DataFrame]:
    with cached(wire.decode(deduplicate_entries(entries))) as decoded:
        output.write("quarantine", get_rejected_entries(decoded))
        yield decoded


def _write_log(entries: DataFrame, output: Output) -> DataFrame:
    with_partition_column = entries.withColumn("topic_folder", col("topic"))
    log_table = output.write(
        "log",
        with_partition_column,
        ["topic_folder"],
        sorted_by=["log_partition", "log_offset"],
    )
    return log_table.drop("topic_folder")
