-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{next_run}}, {{definitions}},
    reg AS (SELECT feature_id, feature_name, description, data_type, source_table, transformation_summary,
                   update_frequency, quality_metrics, created_at AT TIME ZONE 'UTC' AS created_at,
                   last_updated_at AT TIME ZONE 'UTC' AS last_updated_at FROM feature_registry),
    {{catalog_after}},
    span AS (SELECT min(feature_date) AS lo, max(feature_date) AS hi FROM feature_snapshots),
    days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
             FROM span),
    ev AS (SELECT CAST(user_id AS VARCHAR) AS uid, event_time AT TIME ZONE 'UTC' AS t FROM click_facts
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
    activity AS (
        SELECT days.d, ev.uid, max(ev.t) AS t FROM days JOIN ev
            ON ev.t >= CAST(days.d AS TIMESTAMP) - INTERVAL 90 DAY AND ev.t < CAST(days.d AS TIMESTAMP) + INTERVAL 1 DAY
        GROUP BY 1, 2),
    wide AS (
        SELECT c.customer_id, days.d AS feature_date,
               CAST(days.d - c.signup_date AS BIGINT) AS days_since_signup,
               COALESCE(CAST(floor((epoch_us(CAST(days.d AS TIMESTAMP)) - epoch_us(a.t)) / 86400000000.0) AS BIGINT), 9999)
                   AS days_since_last_activity
        FROM customer_dim c CROSS JOIN days LEFT JOIN activity a ON a.uid = c.customer_id AND a.d = days.d),
    long_ AS (
        SELECT customer_id, 'days_since_signup' AS feature_name, days_since_signup AS feature_value, feature_date
        FROM wide
        UNION ALL
        SELECT customer_id, 'days_since_last_activity', days_since_last_activity, feature_date FROM wide),
    ids AS (SELECT feature_name, min(feature_id) AS fid FROM catalog_after WHERE feature_id IS NOT NULL GROUP BY 1)
    SELECT customer_id, feature_id, feature_name, feature_value, feature_date, created_at AT TIME ZONE 'UTC' AS created_at
    FROM feature_snapshots, span WHERE feature_date NOT BETWEEN span.lo AND span.hi
    UNION ALL
    SELECT l.customer_id, ids.fid, l.feature_name, l.feature_value, l.feature_date, date_trunc('second', clock.run_ts)
    FROM long_ l LEFT JOIN ids USING (feature_name), clock
)
SELECT * REPLACE (timezone('UTC', "created_at") AS "created_at") FROM result
