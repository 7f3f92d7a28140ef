clock AS (
    SELECT CAST(CAST(max(log_timestamp AT TIME ZONE 'UTC') AS DATE) + 1 AS TIMESTAMP) AS run_ts,
           CAST(max(log_timestamp AT TIME ZONE 'UTC') AS DATE) + 1 AS run_day
    FROM run_log)
