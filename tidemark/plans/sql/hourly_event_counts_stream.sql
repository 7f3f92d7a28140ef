-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{facts}},
    f AS (SELECT * FROM facts
          WHERE event_time IS NOT NULL AND epoch_us(event_time) - epoch_us(created_at) <= 86400000000)
    SELECT date_trunc('hour', event_time) AS window_start, lower(trim(event_type)) AS event_type,
           count(*) AS events, count(DISTINCT user_id) AS users
    FROM f GROUP BY 1, 2
)
SELECT * REPLACE (timezone('UTC', "window_start") AS "window_start") FROM result
