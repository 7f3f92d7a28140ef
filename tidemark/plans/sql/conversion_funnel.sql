WITH {{sessions}},
s1 AS (SELECT user_id, session_start, min(event_time) FILTER (WHERE et = 'page_view') AS t1
       FROM sev GROUP BY 1, 2),
s2 AS (SELECT s1.*, (SELECT min(e.event_time) FROM sev e
                     WHERE e.user_id = s1.user_id AND e.session_start = s1.session_start
                       AND e.et = 'add_to_cart' AND e.event_time >= s1.t1) AS t2 FROM s1),
s3 AS (SELECT s2.*, (SELECT min(e.event_time) FROM sev e
                     WHERE e.user_id = s2.user_id AND e.session_start = s2.session_start
                       AND e.et = 'checkout_start' AND e.event_time >= s2.t2) AS t3 FROM s2),
s4 AS (SELECT s3.*, (SELECT min(e.event_time) FROM sev e
                     WHERE e.user_id = s3.user_id AND e.session_start = s3.session_start
                       AND e.et = 'purchase' AND e.event_time >= s3.t3) AS t4 FROM s3)
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(t1) AS step1,
       count(t2) AS step2, count(t3) AS step3, count(t4) AS step4, count(t4) / count(*) AS conversion
FROM s4 GROUP BY 1
