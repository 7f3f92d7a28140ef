WITH s AS (
    SELECT feature_name, feature_date, count(*) AS row_count,
           100.0 * count(*) FILTER (WHERE feature_value IS NULL) / count(*) AS null_pct,
           100.0 * count(*) FILTER (WHERE feature_value = 9999) / count(*) AS sentinel_pct,
           min(feature_value) FILTER (WHERE feature_value <> 9999) AS min_value,
           max(feature_value) FILTER (WHERE feature_value <> 9999) AS max_value
    FROM feature_snapshots GROUP BY 1, 2)
SELECT *, CASE WHEN feature_name = 'days_since_signup' THEN
                   CASE WHEN null_pct = 0 AND (min_value IS NULL OR min_value >= 0) THEN 'PASSED' ELSE 'FAILED' END
               WHEN feature_name = 'days_since_last_activity' THEN
                   CASE WHEN null_pct < 5 THEN 'PASSED' ELSE 'FAILED' END
               ELSE 'UNCHECKED' END AS status
FROM s
