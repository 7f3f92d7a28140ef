{{facts}},
deduped AS (
    SELECT event_id, user_id, event_type, page_url, duration_ms, event_time, created_at
    FROM (SELECT *, row_number() OVER (
                 PARTITION BY event_id
                 ORDER BY created_at, duration_ms DESC NULLS LAST, event_time NULLS FIRST,
                          user_id NULLS FIRST, event_type NULLS FIRST, page_url NULLS FIRST) AS rn
          FROM facts)
    WHERE rn = 1)
