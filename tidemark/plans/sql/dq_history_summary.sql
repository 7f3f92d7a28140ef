-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH d AS (SELECT check_name, status, result_value, message, run_time AT TIME ZONE 'UTC' AS run_time FROM dq_log)
    SELECT check_name, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failed,
           count(*) FILTER (WHERE status = 'ERROR') AS errors, max(run_time) AS last_run,
           first(status ORDER BY run_time DESC, CASE status WHEN 'ERROR' THEN 0 WHEN 'FAILED' THEN 1
                                                             WHEN 'PASSED' THEN 2 ELSE 3 END) AS last_status,
           max(run_time) FILTER (WHERE status = 'FAILED') AS last_failure,
           max(result_value) FILTER (WHERE status = 'FAILED') AS max_failed_value
    FROM d GROUP BY 1
)
SELECT * REPLACE (timezone('UTC', "last_run") AS "last_run", timezone('UTC', "last_failure") AS "last_failure") FROM result
