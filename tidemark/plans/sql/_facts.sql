facts AS (
    SELECT event_id, user_id, event_type, page_url, duration_ms,
           event_time AT TIME ZONE 'UTC' AS event_time,
           created_at AT TIME ZONE 'UTC' AS created_at
    FROM click_facts)
