WITH {{deduped}},
pud AS (SELECT CAST(event_time AS DATE) AS activity_date, user_id, count(*) AS n
        FROM deduped WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT DISTINCT customer_id FROM customer_dim)
SELECT activity_date, count(*) AS active_users, count(k.customer_id) AS known_users,
       CAST(sum(n) AS BIGINT) AS events
FROM pud LEFT JOIN keys k ON k.customer_id = CAST(pud.user_id AS VARCHAR)
GROUP BY 1
