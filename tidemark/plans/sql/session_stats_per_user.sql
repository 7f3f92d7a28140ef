-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{sessions}}
    SELECT user_id, count(*) AS sessions, avg(duration_s) AS avg_duration_s, max(duration_s) AS max_duration_s,
           avg(events) AS avg_events, min(session_start) AS first_session_start,
           max(session_start) AS last_session_start
    FROM sessions GROUP BY 1
)
SELECT * REPLACE (timezone('UTC', "first_session_start") AS "first_session_start", timezone('UTC', "last_session_start") AS "last_session_start") FROM result
