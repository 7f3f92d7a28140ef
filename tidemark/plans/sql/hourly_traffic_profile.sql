WITH {{deduped}},
ev AS (SELECT * FROM deduped WHERE event_time IS NOT NULL),
span AS (SELECT CAST(min(event_time) AS DATE) AS lo, CAST(max(event_time) AS DATE) AS hi FROM ev),
days AS (SELECT isodow(CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                   INTERVAL 1 DAY)) AS DATE)) AS wd FROM span),
dc AS (SELECT wd, count(*) AS n FROM days GROUP BY 1),
c AS (SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
             count(*) AS events, count(DISTINCT user_id) AS users
      FROM ev GROUP BY 1, 2)
SELECT c.weekday, c.hour_of_day, c.events, c.users, c.events / dc.n AS avg_events_per_day
FROM c JOIN dc ON dc.wd = c.weekday
