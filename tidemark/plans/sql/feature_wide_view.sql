SELECT customer_id, feature_date,
       first(feature_value ORDER BY created_at DESC, feature_value DESC NULLS LAST)
           FILTER (WHERE feature_name = 'days_since_signup') AS days_since_signup,
       first(feature_value ORDER BY created_at DESC, feature_value DESC NULLS LAST)
           FILTER (WHERE feature_name = 'days_since_last_activity') AS days_since_last_activity
FROM feature_snapshots GROUP BY 1, 2
