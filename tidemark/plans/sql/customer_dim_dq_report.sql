WITH {{next_run}},
shared AS (SELECT lower(trim(email)) AS k FROM customer_dim WHERE email IS NOT NULL
           GROUP BY 1 HAVING count(DISTINCT customer_id) > 1),
m AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE email IS NULL) AS n1,
           count(*) FILTER (WHERE email IS NOT NULL
                            AND (email <> lower(trim(email)) OR NOT contains(email, '@'))) AS n2,
           count(*) FILTER (WHERE lower(trim(email)) IN (SELECT k FROM shared)) AS n3,
           count(*) FILTER (WHERE signup_date > (SELECT run_day FROM clock)) AS n4,
           count(*) FILTER (WHERE region IS NULL OR region NOT IN ('East', 'West', 'North', 'South')) AS n5
    FROM customer_dim),
checks AS (
    SELECT 'Null email check' AS check_name, n1 AS c FROM m
    UNION ALL SELECT 'Email format check', n2 FROM m
    UNION ALL SELECT 'Shared email check', n3 FROM m
    UNION ALL SELECT 'Future signup_date check', n4 FROM m
    UNION ALL SELECT 'Region value check', n5 FROM m)
SELECT check_name, CASE WHEN c > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
       CASE WHEN c > 0 THEN c ELSE 0 END AS result_value,
       CASE WHEN c > 0 THEN CAST(c AS VARCHAR) || ' rows failed' ELSE 'No failures' END AS message
FROM checks
UNION ALL
SELECT 'Row count check', CASE WHEN total = 0 THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN total = 0 THEN 0 ELSE total END,
       CASE WHEN total = 0 THEN 'No rows found in dim_customer' ELSE 'Rows exist' END
FROM m
