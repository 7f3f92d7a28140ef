-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{facts}}
    SELECT event_id, user_id, event_type, page_url, duration_ms, event_time, created_at,
           CAST(event_time AS DATE) AS event_date
    FROM facts
)
SELECT * REPLACE (timezone('UTC', "event_time") AS "event_time", timezone('UTC', "created_at") AS "created_at") FROM result
