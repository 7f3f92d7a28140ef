WITH {{deduped}},
pairs AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
          FROM deduped WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT user_id, min(d) AS f FROM pairs GROUP BY 1)
SELECT d AS activity_date, count(*) AS active_users,
       count(*) FILTER (WHERE d = f) AS new_users,
       count(*) - count(*) FILTER (WHERE d = f) AS returning_users
FROM pairs JOIN firsts USING (user_id)
GROUP BY 1
