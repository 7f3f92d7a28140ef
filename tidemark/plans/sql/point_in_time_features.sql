WITH {{deduped}},
wide AS (
    SELECT customer_id, feature_date,
           first(feature_value ORDER BY created_at DESC, feature_value DESC NULLS LAST)
               FILTER (WHERE feature_name = 'days_since_signup') AS days_since_signup,
           first(feature_value ORDER BY created_at DESC, feature_value DESC NULLS LAST)
               FILTER (WHERE feature_name = 'days_since_last_activity') AS days_since_last_activity
    FROM feature_snapshots GROUP BY 1, 2
),
events AS (SELECT event_id, user_id, event_time, CAST(user_id AS VARCHAR) AS customer_id, CAST(event_time AS DATE) AS day
           FROM deduped WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT e.event_id, e.user_id, e.event_time, w.feature_date, w.days_since_signup, w.days_since_last_activity
FROM events e ASOF LEFT JOIN wide w ON e.customer_id = w.customer_id AND e.day > w.feature_date
