WITH {{deduped}},
scoped AS (SELECT CAST(event_time AS DATE) AS day, lower(trim(event_type)) AS event_type, created_at
           FROM deduped WHERE event_time <= created_at),
span AS (SELECT min(day) AS first_day, CAST(max(created_at) AS DATE) - 1 AS last_day FROM scoped),
grid AS (SELECT CAST(d AS DATE) AS day, event_type
         FROM (SELECT unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM span),
              (SELECT DISTINCT event_type FROM scoped)),
daily AS (SELECT g.day, g.event_type, count(s.day) AS events
          FROM grid g LEFT JOIN scoped s ON s.day = g.day AND s.event_type IS NOT DISTINCT FROM g.event_type GROUP BY 1, 2),
usual AS (SELECT a.day, a.event_type, any_value(a.events) AS events, median(b.events) AS usual_events
          FROM daily a JOIN daily b ON a.event_type IS NOT DISTINCT FROM b.event_type AND b.day BETWEEN a.day - 28 AND a.day - 1
          WHERE a.day >= (SELECT first_day + 28 FROM span) GROUP BY 1, 2)
SELECT day AS activity_date, event_type, events, CAST(usual_events AS DOUBLE) AS usual_events,
       CASE WHEN events < 20 AND usual_events < 20 THEN 'ok' WHEN events < usual_events / 2 THEN 'low'
            WHEN events > 2 * usual_events THEN 'high' ELSE 'ok' END AS status
FROM usual
