WITH d AS (SELECT max(feature_date) AS as_of FROM feature_snapshots)
SELECT CASE WHEN feature_value IS NULL OR feature_value = 9999 THEN 'dormant'
            WHEN feature_value <= 7 THEN 'active' WHEN feature_value <= 30 THEN 'cooling' ELSE 'lapsed' END
           AS segment,
       count(DISTINCT customer_id) AS customers, count(*) AS row_count
FROM feature_snapshots, d
WHERE feature_date = d.as_of AND feature_name = 'days_since_last_activity'
GROUP BY 1
