WITH {{customer_records}},
src AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id, first_name, email, signup_date, region
        FROM raw_customers WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, count(*) AS candidates FROM src GROUP BY 1 HAVING count(*) > 1)
SELECT customer_id, candidates, customer_id IN (SELECT customer_id FROM customer_dim) AS stored FROM c
