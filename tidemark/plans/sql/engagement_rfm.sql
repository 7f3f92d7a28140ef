WITH {{deduped}}, {{next_run}},
pu AS (SELECT d.user_id,
              CAST(floor((epoch_us(clock.run_ts) - epoch_us(max(d.event_time))) / 86400000000.0) AS BIGINT)
                  AS recency_days,
              count(*) AS frequency, CAST(COALESCE(sum(d.duration_ms), 0) AS BIGINT) AS total_duration_ms
       FROM deduped d, clock
       WHERE d.user_id IS NOT NULL AND d.event_time >= clock.run_ts - INTERVAL 90 DAY
         AND d.event_time < clock.run_ts
       GROUP BY d.user_id, clock.run_ts),
n AS (SELECT count(*) AS n FROM pu)
SELECT user_id, recency_days, frequency, total_duration_ms,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY total_duration_ms) - 1) / n) AS INTEGER) AS m_score
FROM pu, n
