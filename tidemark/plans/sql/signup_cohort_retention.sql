WITH {{deduped}},
signups AS (SELECT customer_id, min(signup_date) AS signup FROM customer_dim WHERE signup_date IS NOT NULL GROUP BY 1),
cohorts AS (SELECT customer_id, signup, CAST(date_trunc('month', signup) AS DATE) AS cohort_month FROM signups),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (SELECT c.cohort_month, c.customer_id,
                  CAST(datediff('month', c.cohort_month, CAST(d.event_time AS DATE)) AS INTEGER) AS months_since
           FROM deduped d JOIN cohorts c ON c.customer_id = CAST(d.user_id AS VARCHAR)
           WHERE d.event_time >= c.signup)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
