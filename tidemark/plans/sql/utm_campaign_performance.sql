WITH {{sessions}}, {{utm}}
SELECT utm_source, utm_medium, utm_campaign, count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(events) AS BIGINT) AS events, count(*) FILTER (WHERE purchases > 0) AS purchase_sessions,
       CAST(sum(purchases) AS BIGINT) AS purchases
FROM utm WHERE utm_campaign IS NOT NULL
GROUP BY 1, 2, 3
