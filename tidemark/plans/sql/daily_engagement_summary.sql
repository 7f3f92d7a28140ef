WITH {{deduped}}
SELECT CAST(event_time AS DATE) AS event_date, lower(trim(event_type)) AS event_type,
       count(*) AS events, count(DISTINCT user_id) AS users,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, avg(duration_ms) AS avg_duration_ms
FROM deduped WHERE event_time IS NOT NULL
GROUP BY 1, 2
