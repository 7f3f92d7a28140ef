-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{sessions}},
    pu AS (SELECT CAST(user_id AS VARCHAR) AS cid, count(*) AS ev, min(event_time) AS fe, max(event_time) AS le,
                  count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS pur, sum(duration_ms) AS dur
           FROM deduped WHERE user_id IS NOT NULL GROUP BY 1),
    ps AS (SELECT CAST(user_id AS VARCHAR) AS cid, count(*) AS n FROM sessions GROUP BY 1)
    SELECT c.customer_id, c.first_name, c.email, c.signup_date, c.region, COALESCE(pu.ev, 0) AS events,
           COALESCE(ps.n, 0) AS sessions, pu.fe AS first_event_time, pu.le AS last_event_time,
           COALESCE(pu.pur, 0) AS purchases, COALESCE(CAST(pu.dur AS BIGINT), 0) AS total_duration_ms
    FROM customer_dim c LEFT JOIN pu ON pu.cid = c.customer_id LEFT JOIN ps ON ps.cid = c.customer_id
)
SELECT * REPLACE (timezone('UTC', "first_event_time") AS "first_event_time", timezone('UTC', "last_event_time") AS "last_event_time") FROM result
