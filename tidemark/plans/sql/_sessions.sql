{{deduped}},
sev0 AS (
    SELECT *, lower(trim(event_type)) AS et,
           CASE WHEN page_url IS NOT NULL THEN regexp_extract(page_url, '^[^?#]*', 0) END AS page,
           lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev_t,
           lag(CASE WHEN page_url IS NOT NULL THEN regexp_extract(page_url, '^[^?#]*', 0) END)
               OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev_page
    FROM deduped WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
sev1 AS (
    SELECT *, (prev_t IS NULL OR epoch_us(event_time) - epoch_us(prev_t) > 1800000000) AS is_start
    FROM sev0),
sev AS (
    SELECT *, max(CASE WHEN is_start THEN event_time END) OVER (
               PARTITION BY user_id ORDER BY event_time, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
    FROM sev1),
sessions AS (
    SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS events,
           CAST(floor((epoch_us(max(event_time)) - epoch_us(session_start)) / 1000000.0) AS BIGINT)
               AS duration_s,
           first(page_url ORDER BY event_time, event_id) AS landing_url,
           count(*) FILTER (WHERE et = 'purchase') AS purchases
    FROM sev GROUP BY user_id, session_start)
