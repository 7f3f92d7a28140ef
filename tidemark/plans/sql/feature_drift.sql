WITH days AS (SELECT max(feature_date) AS b,
                     (SELECT max(feature_date) FROM feature_snapshots
                      WHERE feature_date < (SELECT max(feature_date) FROM feature_snapshots)) AS a
              FROM feature_snapshots),
s AS (SELECT f.*, CASE WHEN f.feature_date = days.a THEN 'a' ELSE 'b' END AS side,
             CASE WHEN feature_value IS NULL THEN 'null' WHEN feature_value < 0 THEN 'lt0'
                  WHEN feature_value <= 7 THEN '0-7' WHEN feature_value <= 30 THEN '8-30'
                  WHEN feature_value <= 90 THEN '31-90' WHEN feature_value <= 365 THEN '91-365'
                  WHEN feature_value <= 9998 THEN '366-9998' WHEN feature_value = 9999 THEN '9999'
                  ELSE 'ge10000' END AS bucket
      FROM feature_snapshots f, days
      WHERE f.feature_name IN ('days_since_signup', 'days_since_last_activity')
        AND f.feature_date IN (days.a, days.b)),
rows_ AS (SELECT feature_name, count(*) FILTER (WHERE side = 'a') AS rows_a,
                 count(*) FILTER (WHERE side = 'b') AS rows_b FROM s GROUP BY 1
          HAVING count(*) FILTER (WHERE side = 'a') > 0 AND count(*) FILTER (WHERE side = 'b') > 0),
buckets AS (SELECT unnest(['null', 'lt0', '0-7', '8-30', '31-90', '91-365', '366-9998', '9999', 'ge10000']) AS bucket),
shares AS (
    SELECT r.feature_name, r.rows_a, r.rows_b,
           (SELECT count(*) FROM s WHERE s.feature_name = r.feature_name AND s.bucket = b.bucket AND side = 'a')
               / r.rows_a AS pa,
           (SELECT count(*) FROM s WHERE s.feature_name = r.feature_name AND s.bucket = b.bucket AND side = 'b')
               / r.rows_b AS pb
    FROM rows_ r CROSS JOIN buckets b),
psi AS (SELECT feature_name, rows_a, rows_b,
               sum((CASE WHEN pb = 0 THEN 0.0001 ELSE pb END - CASE WHEN pa = 0 THEN 0.0001 ELSE pa END)
                   * ln(CASE WHEN pb = 0 THEN 0.0001 ELSE pb END / CASE WHEN pa = 0 THEN 0.0001 ELSE pa END)) AS psi
        FROM shares GROUP BY 1, 2, 3),
pc AS (SELECT feature_name, customer_id,
              count(*) FILTER (WHERE side = 'a') AS ca, count(*) FILTER (WHERE side = 'b') AS cb,
              max(feature_value) FILTER (WHERE side = 'a') AS va, max(feature_value) FILTER (WHERE side = 'b') AS vb
       FROM s GROUP BY 1, 2),
ch AS (SELECT feature_name, count(*) FILTER (WHERE va IS DISTINCT FROM vb) / count(*) AS changed_share
       FROM pc WHERE ca = 1 AND cb = 1 GROUP BY 1)
SELECT psi.feature_name, psi.rows_a, psi.rows_b, psi.psi, ch.changed_share
FROM psi LEFT JOIN ch USING (feature_name)
