-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{facts}}
    SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS event_rows,
           max(created_at) AS last_loaded
    FROM facts WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1
)
SELECT * REPLACE (timezone('UTC', "first_seen") AS "first_seen", timezone('UTC', "last_seen") AS "last_seen", timezone('UTC', "last_loaded") AS "last_loaded") FROM result
