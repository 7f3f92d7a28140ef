-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    SELECT customer_id, first_name, email, signup_date, region, is_active, created_at AT TIME ZONE 'UTC' AS created_at
    FROM customer_dim
)
SELECT * REPLACE (timezone('UTC', "created_at") AS "created_at") FROM result
