WITH {{sessions}},
per AS (SELECT user_id, session_start,
               min(event_time) FILTER (WHERE et = 'add_to_cart') AS cart,
               max(event_time) FILTER (WHERE et = 'purchase') AS bought
        FROM sev GROUP BY 1, 2)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS cart_sessions,
       count(*) FILTER (WHERE bought IS NULL OR bought < cart) AS abandoned,
       count(*) FILTER (WHERE bought IS NULL OR bought < cart) / count(*) AS abandonment_rate
FROM per WHERE cart IS NOT NULL
GROUP BY 1
