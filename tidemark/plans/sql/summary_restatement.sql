WITH {{click_records}}, {{facts}}, {{next_run}},
later AS (
    SELECT event_id, user_id, event_type, page_url, duration_ms, event_time, created_at FROM facts
    UNION ALL
    SELECT r.event_id, r.user_id, r.event_type, r.page_url, r.duration_ms, r."timestamp", clock.run_ts
    FROM raw_clickstream r, clock
    WHERE r.event_id IS NOT NULL AND r.event_id NOT IN (SELECT event_id FROM click_facts)),
both_states AS (
    SELECT 'before' AS state, event_id, user_id, event_type, page_url, duration_ms, event_time, created_at FROM facts
    UNION ALL SELECT 'after', * FROM later),
kept AS (
    SELECT * FROM both_states
    QUALIFY row_number() OVER (PARTITION BY state, event_id
                               ORDER BY created_at, duration_ms DESC NULLS LAST, event_time NULLS FIRST, user_id NULLS FIRST,
                                        event_type NULLS FIRST, page_url NULLS FIRST) = 1),
summary AS (
    SELECT CAST(event_time AS DATE) AS event_date, lower(trim(event_type)) AS event_type,
           count(*) FILTER (WHERE state = 'before') AS events_before, count(*) FILTER (WHERE state = 'after') AS events_after,
           count(DISTINCT user_id) FILTER (WHERE state = 'before') AS users_before,
           count(DISTINCT user_id) FILTER (WHERE state = 'after') AS users_after,
           CAST(sum(duration_ms) FILTER (WHERE state = 'before') AS BIGINT) AS total_duration_ms_before,
           CAST(sum(duration_ms) FILTER (WHERE state = 'after') AS BIGINT) AS total_duration_ms_after
    FROM kept WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT * FROM summary
WHERE events_before <> events_after OR users_before <> users_after
   OR total_duration_ms_before IS DISTINCT FROM total_duration_ms_after
