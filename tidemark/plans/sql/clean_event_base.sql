-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{deduped}}
    SELECT event_id, user_id, event_type, page_url, duration_ms, event_time, created_at FROM deduped
)
SELECT * REPLACE (timezone('UTC', "event_time") AS "event_time", timezone('UTC', "created_at") AS "created_at") FROM result
