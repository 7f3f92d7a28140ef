WITH {{deduped}},
ev AS (SELECT * FROM deduped WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
h AS (SELECT user_id, date_trunc('hour', event_time) AS hr, count(*) AS n FROM ev GROUP BY 1, 2),
pu AS (SELECT user_id, count(*) FILTER (WHERE n >= 30) AS busy_hours, CAST(sum(n) AS BIGINT) AS events,
              max(n) AS max_events_per_hour FROM h GROUP BY 1),
tot AS (SELECT count(*) AS t FROM ev)
SELECT user_id, busy_hours, events, max_events_per_hour, events / t AS share_of_all_events
FROM pu, tot WHERE busy_hours >= 24
