WITH {{customer_records}},
records AS (
    SELECT CAST(CAST(trim(customer_id) AS BIGINT) AS VARCHAR) AS customer_id,
           CAST(regexp_extract(file_path, 'dt=([0-9-]{10})/', 1) AS DATE) AS day,
           file_path, line_no, first_name, email, sd AS signup_date, region
    FROM csv_checked WHERE reason IS NULL AND customer_id IS NOT NULL),
first_rows AS (
    SELECT customer_id, CAST(NULL AS DATE) AS day, first_name, email, signup_date, region FROM customer_dim
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, email NULLS FIRST, region NULLS FIRST,
                               first_name NULLS FIRST, signup_date NULLS FIRST) = 1),
day_rows AS (
    SELECT customer_id, day, first_name, email, signup_date, region FROM records
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY file_path DESC, line_no DESC) = 1),
states AS (
    SELECT *, lag(day) OVER w AS previous, row_number() OVER w AS number,
           lag(row(first_name, email, signup_date, region)) OVER w AS before
    FROM (FROM first_rows UNION ALL FROM day_rows)
    WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)),
versions AS (
    SELECT * FROM states
    WHERE number = 1 OR row(first_name, email, signup_date, region) IS DISTINCT FROM before)
SELECT customer_id, first_name, email, signup_date, region, day AS valid_from,
       lead(day) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST) AS valid_to
FROM versions
