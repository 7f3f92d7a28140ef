-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{click_records}}, {{facts}}, {{next_run}}
    SELECT event_id, user_id, event_type, page_url, duration_ms, event_time, created_at FROM facts
    UNION ALL
    SELECT r.event_id, r.user_id, r.event_type, r.page_url, r.duration_ms, r."timestamp", clock.run_ts
    FROM raw_clickstream r, clock
    WHERE r.event_id IS NOT NULL AND r.event_id NOT IN (SELECT event_id FROM click_facts)
)
SELECT * REPLACE (timezone('UTC', "event_time") AS "event_time", timezone('UTC', "created_at") AS "created_at") FROM result
