-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{sessions}}
    SELECT user_id, session_start, session_end, events, duration_s, landing_url, purchases FROM sessions
)
SELECT * REPLACE (timezone('UTC', "session_start") AS "session_start", timezone('UTC', "session_end") AS "session_end") FROM result
