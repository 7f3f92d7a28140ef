WITH {{deduped}},
regions AS (SELECT customer_id, min({{clean_region}}) AS region FROM customer_dim GROUP BY 1),
pud AS (SELECT CAST(user_id AS VARCHAR) AS customer_id, CAST(event_time AS DATE) AS activity_date,
               count(*) AS n, sum(duration_ms) AS dur
        FROM deduped WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT activity_date, region, CAST(sum(n) AS BIGINT) AS events,
       count(DISTINCT customer_id) AS active_customers, CAST(sum(dur) AS BIGINT) AS total_duration_ms
FROM pud JOIN regions USING (customer_id)
GROUP BY 1, 2
