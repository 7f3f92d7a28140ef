-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{customer_records}}, {{next_run}},
    src AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id, first_name, email, signup_date, region
            FROM raw_customers WHERE customer_id IS NOT NULL),
    dim AS (SELECT customer_id, first_name, email, signup_date, region, is_active,
                   created_at AT TIME ZONE 'UTC' AS created_at FROM customer_dim)
    SELECT d.customer_id,
           CASE WHEN s.customer_id IS NOT NULL THEN s.first_name ELSE d.first_name END AS first_name,
           CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE d.email END AS email,
           CASE WHEN s.customer_id IS NOT NULL THEN s.signup_date ELSE d.signup_date END AS signup_date,
           CASE WHEN s.customer_id IS NOT NULL THEN s.region ELSE d.region END AS region,
           d.is_active, d.created_at
    FROM dim d LEFT JOIN src s ON s.customer_id = d.customer_id
    UNION ALL
    SELECT s.customer_id, s.first_name, s.email, s.signup_date, s.region, true, clock.run_ts
    FROM src s, clock WHERE s.customer_id NOT IN (SELECT customer_id FROM customer_dim)
)
SELECT * REPLACE (timezone('UTC', "created_at") AS "created_at") FROM result
