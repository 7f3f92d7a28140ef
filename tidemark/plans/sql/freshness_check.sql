-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{facts}}, {{next_run}},
    s AS (SELECT max(event_time) AS max_event_time, max(created_at) AS max_created_at,
                 count(*) FILTER (WHERE event_time > clock.run_ts) AS future_rows,
                 count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(event_time) > 172800000000) AS late_rows,
                 CAST(floor((epoch_us(clock.run_ts) - epoch_us(max(event_time))) / 3600000000.0) AS BIGINT) AS lag_hours
          FROM facts, clock GROUP BY clock.run_ts)
    SELECT max_event_time, max_created_at, lag_hours, future_rows, late_rows,
           CASE WHEN lag_hours IS NULL OR lag_hours > 36 THEN 'FAILED' ELSE 'PASSED' END AS status
    FROM s
)
SELECT * REPLACE (timezone('UTC', "max_event_time") AS "max_event_time", timezone('UTC', "max_created_at") AS "max_created_at") FROM result
