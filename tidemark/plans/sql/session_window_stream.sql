-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{facts}},
    f AS (SELECT * FROM facts
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL
            AND epoch_us(event_time) - epoch_us(created_at) <= 86400000000),
    g AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev_t FROM f),
    s AS (SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(event_time) - epoch_us(prev_t) > 1800000000
                             THEN 1 ELSE 0 END)
                        OVER (PARTITION BY user_id ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
          FROM g)
    SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_rows
    FROM s GROUP BY user_id, sid
)
SELECT * REPLACE (timezone('UTC', "session_start") AS "session_start", timezone('UTC', "session_end") AS "session_end") FROM result
