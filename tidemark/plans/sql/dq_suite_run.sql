WITH {{customer_records}},
m AS (SELECT count(*) AS total, count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
             count(DISTINCT customer_id) AS dist FROM raw_customers)
SELECT 'Null customer_id check' AS check_name,
       CASE WHEN nulls > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
       CASE WHEN nulls > 0 THEN nulls ELSE 0 END AS result_value,
       CASE WHEN nulls > 0 THEN CAST(nulls AS VARCHAR) || ' NULL customer_id(s) found' ELSE 'No NULLs found' END
           AS message
FROM m
UNION ALL
SELECT 'Unique customer_id check',
       CASE WHEN dist <> total THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN dist <> total THEN total - dist ELSE dist END,
       CASE WHEN dist <> total THEN CAST(total - dist AS VARCHAR) || ' duplicate customer_id(s) found'
            ELSE 'All values unique' END
FROM m
UNION ALL
SELECT 'Row count check', CASE WHEN total = 0 THEN 'FAILED' ELSE 'PASSED' END,
       CASE WHEN total = 0 THEN 0 ELSE total END,
       CASE WHEN total = 0 THEN 'No rows found in raw_customer_demographics' ELSE 'Rows exist' END
FROM m
