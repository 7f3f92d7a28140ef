WITH {{customer_records}}, {{click_records}},
n AS (SELECT count(*) AS c FROM raw_customers),
j AS (SELECT count(*) AS c FROM raw_clickstream),
k AS (SELECT count(*) AS c FROM raw_clickstream
      WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM click_facts)),
top AS (SELECT COALESCE(max(log_id), 0) AS t FROM run_log),
rows_ AS (
    SELECT 1 AS i, 'INFO' AS log_level, 'load_csv' AS step_name, 'Starting CSV data load' AS message,
           CAST(NULL AS BIGINT) AS records_loaded
    UNION ALL SELECT 2, 'INFO', 'load_csv', 'CSV file loaded successfully with ' || CAST(n.c AS VARCHAR) || ' rows.', n.c FROM n
    UNION ALL SELECT 3, 'INFO', 'load_json', 'Starting JSON data load', NULL
    UNION ALL SELECT 4, 'INFO', 'load_json', 'JSON file loaded successfully with ' || CAST(j.c AS VARCHAR) || ' rows.', j.c FROM j
    UNION ALL SELECT 5, 'INFO', 'load_dim_customer', 'dim_customer loaded successfully.', NULL
    UNION ALL SELECT 6, 'INFO', 'load_fact_click_events', 'fact_click_events loaded successfully.', k.c FROM k)
SELECT top.t + i AS log_id, log_level, step_name, message, records_loaded, CAST(NULL AS VARCHAR) AS error_details
FROM rows_, top
