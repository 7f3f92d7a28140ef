WITH params AS (SELECT max(feature_date) + 1 AS as_of FROM feature_snapshots),
m AS (SELECT as_of, CAST(as_of AS TIMESTAMP) AS mid FROM params),
activity AS (
    SELECT CAST(f.user_id AS VARCHAR) AS uid, max(f.event_time AT TIME ZONE 'UTC') AS t
    FROM click_facts f, m
    WHERE f.user_id IS NOT NULL AND f.event_time IS NOT NULL
      AND f.event_time AT TIME ZONE 'UTC' >= m.mid - INTERVAL 90 DAY
    GROUP BY 1),
wide AS (
    SELECT c.customer_id, m.as_of AS feature_date,
           CAST(m.as_of - c.signup_date AS BIGINT) AS days_since_signup,
           COALESCE(CAST(floor((epoch_us(m.mid) - epoch_us(a.t)) / 86400000000.0) AS BIGINT), 9999)
               AS days_since_last_activity
    FROM customer_dim c CROSS JOIN m LEFT JOIN activity a ON a.uid = c.customer_id)
SELECT customer_id, 'days_since_signup' AS feature_name, days_since_signup AS feature_value, feature_date
FROM wide
UNION ALL
SELECT customer_id, 'days_since_last_activity', days_since_last_activity, feature_date FROM wide
