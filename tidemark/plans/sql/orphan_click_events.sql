-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    SELECT user_id, count(*) AS event_rows, count(DISTINCT event_id) AS distinct_events,
           min(event_time AT TIME ZONE 'UTC') AS first_event_time, max(event_time AT TIME ZONE 'UTC') AS last_event_time
    FROM click_facts
    WHERE user_id IS NOT NULL AND CAST(user_id AS VARCHAR) NOT IN (SELECT customer_id FROM customer_dim)
    GROUP BY 1
)
SELECT * REPLACE (timezone('UTC', "first_event_time") AS "first_event_time", timezone('UTC', "last_event_time") AS "last_event_time") FROM result
