WITH m AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE event_id IS NULL) AS n1,
           count(*) - count(DISTINCT event_id) AS n2, count(*) FILTER (WHERE user_id IS NULL) AS n3,
           count(*) FILTER (WHERE user_id IS NOT NULL
                            AND CAST(user_id AS VARCHAR) NOT IN (SELECT customer_id FROM customer_dim)) AS n4
    FROM click_facts),
checks AS (
    SELECT 'Null event_id check' AS check_name, n1 AS c FROM m
    UNION ALL SELECT 'Unique event_id check', n2 FROM m
    UNION ALL SELECT 'Null user_id check', n3 FROM m
    UNION ALL SELECT 'Orphan user_id check', n4 FROM m)
SELECT check_name, CASE WHEN c > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
       CASE WHEN c > 0 THEN c ELSE 0 END AS result_value,
       CASE WHEN c > 0 THEN CAST(c AS VARCHAR) || ' rows failed' ELSE 'No failures' END AS message
FROM checks
UNION ALL
SELECT 'Row count check', CASE WHEN total = 0 THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN total = 0 THEN 0 ELSE total END,
       CASE WHEN total = 0 THEN 'No rows found in fact_click_events' ELSE 'Rows exist' END
FROM m
