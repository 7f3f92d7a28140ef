WITH {{sessions}}
SELECT prev_page AS from_page, page AS to_page, count(*) AS transitions,
       count(DISTINCT CAST(user_id AS VARCHAR) || '|' || CAST(session_start AS VARCHAR)) AS sessions
FROM sev
WHERE NOT is_start AND page IS NOT NULL AND prev_page IS NOT NULL
GROUP BY 1, 2
