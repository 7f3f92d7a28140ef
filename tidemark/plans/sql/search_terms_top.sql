WITH {{deduped}},
s0 AS (SELECT user_id, event_time, regexp_extract(page_url, '^[^?#]*\?([^#]*)', 1) AS q
       FROM deduped
       WHERE event_time IS NOT NULL AND page_url IS NOT NULL
         AND regexp_extract(page_url, '^[^?]*', 0) LIKE '%/search'),
s AS (SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS search_month,
             lower(trim(url_decode(replace(regexp_extract(q, '(?:^|&)q=([^&#]*)', 1), '+', ' ')))) AS term
      FROM s0 WHERE regexp_matches(q, '(?:^|&)q=')),
c AS (SELECT search_month, term, count(*) AS searches, count(DISTINCT user_id) AS searchers
      FROM s WHERE term IS NOT NULL AND term <> '' GROUP BY 1, 2)
SELECT search_month, CAST(term_rank AS INTEGER) AS term_rank, term, searches, searchers
FROM (SELECT *, row_number() OVER (PARTITION BY search_month ORDER BY searches DESC, term) AS term_rank FROM c)
WHERE term_rank <= 20
