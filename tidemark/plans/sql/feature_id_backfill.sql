-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH ids AS (SELECT feature_name, min(feature_id) AS fid FROM feature_registry
                 WHERE feature_id IS NOT NULL GROUP BY 1)
    SELECT s.customer_id, COALESCE(s.feature_id, ids.fid) AS feature_id, s.feature_name, s.feature_value,
           s.feature_date, s.created_at AT TIME ZONE 'UTC' AS created_at
    FROM feature_snapshots s LEFT JOIN ids ON ids.feature_name = s.feature_name
)
SELECT * REPLACE (timezone('UTC', "created_at") AS "created_at") FROM result
