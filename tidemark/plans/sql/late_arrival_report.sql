WITH {{facts}},
f AS (SELECT *, epoch_us(created_at) - epoch_us(event_time) AS delay FROM facts WHERE event_time IS NOT NULL)
SELECT CAST(created_at AS DATE) AS load_date, count(*) AS loaded_rows,
       count(*) FILTER (WHERE delay <= 172800000000) AS on_time,
       count(*) FILTER (WHERE delay > 172800000000 AND delay <= 604800000000) AS late_2d_7d,
       count(*) FILTER (WHERE delay > 604800000000) AS late_over_7d,
       count(*) FILTER (WHERE event_time > created_at) AS future_stamped,
       CAST(floor(max(delay) / 86400000000.0) AS BIGINT) AS max_delay_days
FROM f GROUP BY 1
