-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{facts}}, {{next_run}}
    SELECT event_id, user_id, event_type, page_url, duration_ms, event_time, created_at,
           CASE WHEN event_time < CAST(clock.run_day - 90 AS TIMESTAMP) THEN 'archive' ELSE 'current' END AS tier
    FROM facts, clock
)
SELECT * REPLACE (timezone('UTC', "event_time") AS "event_time", timezone('UTC', "created_at") AS "created_at") FROM result
