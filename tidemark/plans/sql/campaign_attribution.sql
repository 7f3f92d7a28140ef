-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{sessions}}, {{utm}},
    buyers AS (SELECT user_id, min(event_time) AS first_purchase_time FROM deduped
               WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND lower(trim(event_type)) = 'purchase'
               GROUP BY 1),
    touches AS (SELECT u.user_id, u.session_start, u.utm_campaign FROM utm u JOIN buyers b USING (user_id)
                WHERE u.utm_campaign IS NOT NULL AND u.session_start <= b.first_purchase_time),
    agg AS (SELECT user_id, first(utm_campaign ORDER BY session_start, utm_campaign) AS ftc,
                   first(utm_campaign ORDER BY session_start DESC, utm_campaign) AS ltc, count(*) AS touches
            FROM touches GROUP BY 1)
    SELECT b.user_id, b.first_purchase_time, a.ftc AS first_touch_campaign, a.ltc AS last_touch_campaign,
           COALESCE(a.touches, 0) AS touches
    FROM buyers b LEFT JOIN agg a USING (user_id)
)
SELECT * REPLACE (timezone('UTC', "first_purchase_time") AS "first_purchase_time") FROM result
