WITH {{deduped}},
v AS (SELECT CAST(event_time AS DATE) AS d, regexp_extract(page_url, '^[^?#]*', 0) AS page,
             count(*) AS views, count(DISTINCT user_id) AS viewers
      FROM deduped
      WHERE event_time IS NOT NULL AND page_url IS NOT NULL AND lower(trim(event_type)) = 'page_view'
      GROUP BY 1, 2)
SELECT d AS activity_date, CAST(page_rank AS INTEGER) AS page_rank, page, views, viewers
FROM (SELECT *, row_number() OVER (PARTITION BY d ORDER BY views DESC, page) AS page_rank FROM v)
WHERE page_rank <= 10
