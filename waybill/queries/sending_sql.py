"""DuckDB reference SQL for the queries in :mod:`waybill.queries.sending` that return no encoded values."""

from waybill.queries.common_sql import epoch_ms

_OUTBOX_CTES = f"""
WITH outbox AS (
    SELECT DISTINCT * FROM outbox_records WHERE producer_id IS NOT NULL AND batch_id IS NOT NULL
), batches AS (
    SELECT producer_id, batch_id, CAST(count(*) AS INTEGER) AS total_records,
           {epoch_ms("max(written_at)")} AS created_ms
    FROM outbox GROUP BY producer_id, batch_id
)"""

EXPAND_BATCH_REQUESTS = f"""
WITH requests AS (
    SELECT DISTINCT *, {epoch_ms("requested_at")} AS requested_ms FROM batch_requests
    WHERE producer_id IS NOT NULL AND record_count IS NOT NULL
), messages AS (
    SELECT *, 'data' AS kind, unnest(range(record_count)) AS position FROM requests
    UNION ALL BY NAME
    SELECT *, 'manifest' AS kind, record_count AS total_records, requested_ms AS created_ms FROM requests
)
SELECT topic, producer_id,
       row_number() OVER (PARTITION BY topic, producer_id ORDER BY requested_ms, request_id, kind, position) AS seq,
       request_id, kind, 'Data ' || position AS payload, total_records, created_ms
FROM messages
"""

BUILD_MANIFESTS = f"""{_OUTBOX_CTES}
SELECT producer_id, batch_id, total_records, created_ms FROM batches
"""

FRAME_BATCHES = f"""{_OUTBOX_CTES}, messages AS (
    SELECT producer_id, batch_id, created_ms AS batch_ms, 'data' AS kind, line_no, record_id, payload
    FROM outbox JOIN batches USING (producer_id, batch_id)
    UNION ALL BY NAME
    SELECT *, created_ms AS batch_ms, 'manifest' AS kind FROM batches
)
SELECT producer_id,
       row_number()
           OVER (PARTITION BY producer_id ORDER BY batch_ms, batch_id, kind, line_no NULLS LAST, record_id) AS seq,
       batch_id, kind, record_id, payload, total_records, created_ms
FROM messages
"""

OUTBOX_ROUND_TRIP = f"""{_OUTBOX_CTES}, sent AS (
    SELECT producer_id, dense_rank() OVER (PARTITION BY producer_id ORDER BY created_ms, batch_id) AS delivery_no,
           row_number() OVER (PARTITION BY producer_id, batch_id ORDER BY line_no NULLS LAST, record_id) AS pos,
           total_records, payload
    FROM outbox JOIN batches USING (producer_id, batch_id)
)
SELECT 'json' AS wire_format, * FROM sent
UNION ALL
SELECT 'proto', * REPLACE (coalesce(payload, '') AS payload) FROM sent
"""
