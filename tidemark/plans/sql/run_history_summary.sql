-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH r AS (SELECT log_id, log_timestamp AT TIME ZONE 'UTC' AS log_timestamp, log_level, step_name, message,
                      records_loaded, error_details FROM run_log)
    SELECT step_name, count(*) AS entries, count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
           CAST(sum(records_loaded) AS BIGINT) AS loaded_rows_total, avg(records_loaded) AS loaded_rows_avg,
           max(log_timestamp) FILTER (WHERE log_level = 'INFO' AND (records_loaded IS NOT NULL
                                                                     OR message LIKE '%successfully%')) AS last_success,
           max(log_timestamp) FILTER (WHERE log_level = 'ERROR') AS last_error,
           first(error_details ORDER BY log_id DESC) FILTER (WHERE log_level = 'ERROR') AS last_error_details
    FROM r GROUP BY 1
)
SELECT * REPLACE (timezone('UTC', "last_success") AS "last_success", timezone('UTC', "last_error") AS "last_error") FROM result
