-- A session is stored by the first load after which all its events are there and it has ended.
WITH result AS (
    WITH {{sessions}},
    loads AS (SELECT CAST(created_at AS DATE) AS day, max(max(created_at)) OVER (ORDER BY CAST(created_at AS DATE)) AS latest
              FROM facts GROUP BY 1),
    loaded AS (SELECT user_id, session_start, CAST(max(created_at) AS DATE) AS last_load FROM sev GROUP BY ALL),
    closed AS (SELECT user_id, session_start, min(day) AS load_date
               FROM sessions JOIN loaded USING (user_id, session_start)
               JOIN loads ON day >= last_load AND epoch_us(latest) - epoch_us(session_end) > 1800000000
               GROUP BY ALL)
    SELECT user_id, session_start, session_end, events, duration_s, landing_url, purchases, load_date
    FROM sessions JOIN closed USING (user_id, session_start)
)
SELECT * REPLACE (timezone('UTC', "session_start") AS "session_start", timezone('UTC', "session_end") AS "session_end") FROM result
