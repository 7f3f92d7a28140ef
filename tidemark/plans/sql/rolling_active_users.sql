WITH {{deduped}},
pairs AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS d
          FROM deduped WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(CAST(min(d) AS TIMESTAMP), CAST(max(d) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS d FROM pairs),
counts AS (
    SELECT days.d AS activity_date,
           count(DISTINCT p.user_id) FILTER (WHERE p.d = days.d) AS dau,
           count(DISTINCT p.user_id) FILTER (WHERE p.d >= days.d - 6) AS wau,
           count(DISTINCT p.user_id) AS mau
    FROM days LEFT JOIN pairs p ON p.d BETWEEN days.d - 27 AND days.d
    GROUP BY 1)
SELECT activity_date, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM counts
