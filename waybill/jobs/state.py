"""Jobs that materialize the session store as tables and resolve lookups against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from waybill.jobs.conversion import ingest
from waybill.operators import lookups as asking
from waybill.operators.archives import STORE_KEY
from waybill.operators.batches import RECORD_FIELDS, headers, concat_parts, with_records
from waybill.operators.formats import WireFormat
from waybill.operators.merging import PART_KEY, to_parts, merge_load
from waybill.operators.routing import (
    PARTITION_PRODUCER_KEY,
    PRODUCER_KEY,
    by_arrival_time,
    select_data_records,
    max_timestamp,
)
from waybill.operators.sessions import (
    changelog,
    number_selected_records,
    number_records,
    sessions,
)
from waybill.plans.concurrent import run_concurrently
from waybill.plans.staging import stage, stage_and_count, staging_scope
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.folders import Folder
from waybill.sources.output import Output
from waybill.sources.stepwise import StepTable, UpsertTable
from waybill.streaming.store import SessionStore

_PRODUCER_SORT_KEYS = ("producer_id", "start_ms", "first_pos")
_ANSWER_FIELDS = (*RECORD_FIELDS, "body_producer_id")


def write_sessions(
    messages: DataFrame, output: Output, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Write every session with its records to ``sessions``, sorted for lookups by producer."""
    records = select_data_records(messages)
    parts = with_records(
        sessions(records, timing.gap_ms), number_records(records, timing.gap_ms)
    )
    return output.write("sessions", parts, sorted_by=_PRODUCER_SORT_KEYS)


def write_changelog(
    messages: DataFrame, output: Output, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Write ``changes``, the session table's append-only changelog of puts and deletes."""
    return output.write(
        "changes",
        changelog(number_records(select_data_records(messages), timing.gap_ms)),
    )


def write_retained(
    messages: DataFrame,
    output: Output,
    timing: Timing = JOIN_TIMING,
    name: str = "retained_sessions",
) -> DataFrame:
    """Write the sessions still retained at the end of the log and register them as a temporary view."""
    records = select_data_records(messages)
    retained_sessions = asking.get_retained_sessions(
        sessions(records, timing.gap_ms), max_timestamp(messages), timing
    )
    table = output.write(
        name,
        _attach_session_records(retained_sessions, records, timing),
        sorted_by=_PRODUCER_SORT_KEYS,
    )
    table.createOrReplaceTempView(name)
    return table


def write_latest(
    messages: DataFrame, output: Output, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Write each producer's latest session to ``latest_sessions`` as a single row."""
    records = select_data_records(messages)
    latest_sessions = asking.latest(sessions(records, timing.gap_ms))
    assembled_sessions = concat_parts(
        _attach_session_records(latest_sessions, records, timing)
    )
    return output.write("latest_sessions", assembled_sessions, sorted_by=PRODUCER_KEY)


def write_current_batches(stored_sessions: DataFrame, output: Output) -> DataFrame:
    """Write each producer's latest stored session to ``current_batches``."""
    return output.write(
        "current_batches",
        asking.latest(to_parts(stored_sessions)),
        sorted_by=PRODUCER_KEY,
    )


def list_retained(
    messages: DataFrame, lookups: DataFrame, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Return summaries of the producer's retained sessions as of each lookup, with a ``recency`` rank."""
    records = select_data_records(messages).select(*PRODUCER_KEY, "ts_ms", "seq")
    numbered_records, record_count = stage_and_count(
        number_records(records, timing.gap_ms)
    )
    final_snapshots = asking.get_final_snapshots(numbered_records)
    matches = asking.join_sessions_as_of(
        lookups,
        numbered_records,
        final_snapshots,
        timing.retention_ms,
        record_count + lookups.count(),
    )
    return asking.with_recency_rank(matches)


def answer_from_messages(
    messages: DataFrame,
    lookups: DataFrame,
    output: Output,
    timing: Timing = JOIN_TIMING,
    order: Sequence[str] = ("ts_ms", "seq"),
) -> DataFrame:
    """Write ``sessions``, then derive ``answers``: the latest retained session per lookup, or an empty batch."""
    records = select_data_records(messages)
    record_count = records.count()
    numbered_records = number_records(
        records, timing.gap_ms, order=order, size=record_count
    )
    parts = with_records(
        asking.get_final_snapshots(numbered_records),
        numbered_records,
        fields=_ANSWER_FIELDS,
    )
    session_table, (staged_lookups, lookup_count) = run_concurrently(
        messages.sparkSession,
        lambda: output.write("sessions", parts, sorted_by=_PRODUCER_SORT_KEYS),
        lambda: stage_and_count(lookups),
    )
    return output.write(
        "answers",
        asking.resolve_lookups(
            staged_lookups,
            session_table,
            timing.retention_ms,
            record_count + lookup_count,
        ),
    )


def answer_lookups(
    entries: DataFrame,
    lookups: DataFrame,
    wire: WireFormat,
    output: Output,
    timing: Timing = JOIN_TIMING,
) -> DataFrame:
    """Decode one topic's raw entries and run :func:`answer_from_messages` using arrival time.

    Also writes the decoded ``messages`` and ``quarantine`` tables. Records with the same key are
    sessionized together across log partitions.
    """
    messages = by_arrival_time(ingest(entries, wire, output))
    return answer_from_messages(
        messages, lookups, output, timing, order=("ts_ms", "log_partition", "seq")
    )


def answer_from_store(checkpoint: str, lookups: DataFrame, output: Output) -> DataFrame:
    """Resolve lookups against the current session store in an application's ``checkpoint`` and write ``answers``.

    Does not read the log or modify the store. Fails if the application has not completed a step yet.
    """
    store = SessionStore(
        Folder(lookups.sparkSession, checkpoint), PARTITION_PRODUCER_KEY
    )
    return output.write("answers", store.answer(lookups))


class MergedSessions:
    """A session table updated by numbered incremental loads, each applied at most once.

    Attributes:
        table: The sessions with their records, split into parts.
        reports: The sessions created or updated by each load.
    """

    def __init__(self, directory: Folder, timing: Timing = JOIN_TIMING) -> None:
        self.timing = timing
        self.table = UpsertTable(directory / "sessions", PART_KEY)
        self.reports = StepTable(directory / "reports")

    def start_from(self, stored_sessions: DataFrame) -> None:
        """Initialize the table from ``stored_sessions``, dropping any that end before they start. No-op if initialized."""
        self.table.apply(0, to_parts(stored_sessions.filter("start_ms <= end_ms")))

    def merge(self, load_id: int, messages: DataFrame) -> None:
        """Merge a load into the table unless it was already applied. Load IDs must increase, starting from 1."""
        if self.table.has(load_id):
            if not self.reports.has(load_id):
                raise ValueError(
                    f"load {load_id} was never applied, and the table has moved past that number"
                )
            return
        with staging_scope():
            merge_result = merge_load(
                self.table.read(), select_data_records(messages), self.timing.gap_ms
            )
            self.reports.write(load_id, merge_result.report)
            self.table.apply(
                load_id, merge_result.upserts, deletes=merge_result.replaced
            )

    def outcomes(self, load_id: int) -> DataFrame:
        """Return a snapshot of every session after the given load, with its merge outcome for that load."""
        changes = self.reports.read([load_id]).drop("record_count")
        unchanged_defaults = {
            "stored_pieces": 1,
            "new_records": 0,
            "outcome": "unchanged",
        }
        return (
            headers(self.table.read(before=load_id + 1))
            .join(changes, list(STORE_KEY), "left")
            .fillna(unchanged_defaults)
        )


def _attach_session_records(
    selected_sessions: DataFrame, records: DataFrame, timing: Timing
) -> DataFrame:
    """Attach records to a small set of sessions, numbering and nesting only the records that belong to them."""
    selected_sessions = stage(selected_sessions)
    return with_records(
        selected_sessions,
        number_selected_records(records, selected_sessions, timing.gap_ms),
    )
