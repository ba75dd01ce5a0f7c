"""Shared helpers and CTEs for the DuckDB reference queries, which favour readability over performance."""


def epoch_ms(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds. Rounds down, unlike DuckDB's ``epoch_ms``."""
    return f"CAST(floor(epoch_us({timestamp_expr}) / 1000) AS BIGINT)"


def utc_day(epoch_ms_expr: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"DATE '1970-01-01' + CAST(floor({epoch_ms_expr} / 86400000) AS INTEGER)"


def _build_common_ctes(timestamp_col: str) -> str:
    return f"""
WITH RECURSIVE messages AS (
    SELECT *, {epoch_ms(timestamp_col)} AS ts_ms, {epoch_ms("arrived_at")} AS arrived_ms FROM message_log
), records AS (
    SELECT * FROM messages WHERE kind = 'data' AND producer_id IS NOT NULL
), manifests AS (
    SELECT producer_id, seq AS manifest_seq, ts_ms AS manifest_ms, arrived_ms AS manifest_arrived_ms,
           coalesce(total_records, 0) AS total_records, coalesce(created_ms, 0) AS created_ms
    FROM messages WHERE kind = 'manifest' AND producer_id IS NOT NULL
), paused AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY producer_id ORDER BY ts_ms, seq) AS previous_ms FROM records
), placed AS (
    SELECT producer_id, seq, ts_ms, arrived_ms, previous_ms, payload,
           max(CASE WHEN previous_ms IS NULL OR ts_ms - previous_ms > 120000 THEN ts_ms END)
               OVER (PARTITION BY producer_id ORDER BY ts_ms, seq) AS start_ms
    FROM paused
), numbered AS (
    SELECT *, row_number() OVER session AS pos, first_value(seq) OVER session AS first_seq
    FROM placed WINDOW session AS (PARTITION BY producer_id, start_ms ORDER BY ts_ms, seq)
), sessions AS (
    SELECT producer_id, start_ms, max(ts_ms) AS end_ms, first_seq, arg_max(seq, pos) AS last_seq,
           count(*) AS record_count, CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes
    FROM numbered GROUP BY producer_id, start_ms, first_seq
), pairs AS (
    SELECT m.*, r.start_ms, r.ts_ms AS end_ms, r.first_seq, r.seq AS last_seq, r.pos AS record_count,
           greatest(m.manifest_ms, r.ts_ms) AS completed_ms
    FROM manifests m JOIN numbered r ON r.producer_id = m.producer_id AND abs(r.ts_ms - m.manifest_ms) <= 240000
), eager AS (
    SELECT * FROM pairs WHERE record_count = total_records
), verified AS (
    SELECT * FROM eager SEMI JOIN sessions USING (producer_id, last_seq)
)"""


SEND_TIME_CTES = _build_common_ctes("ts")
ARRIVAL_TIME_CTES = _build_common_ctes("arrived_at")
