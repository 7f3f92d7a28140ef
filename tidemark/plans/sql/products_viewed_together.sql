WITH {{deduped}},
hours AS (SELECT user_id, date_trunc('hour', event_time) AS hour, count(*) AS n FROM deduped
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
crawlers AS (SELECT user_id FROM hours WHERE n >= 30 GROUP BY 1 HAVING count(*) >= 24),
paths AS (SELECT user_id, CAST(event_time AS DATE) AS day,
                 regexp_extract(regexp_extract(page_url, '^[^?#]*', 0), '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?(.*)$', 1) AS path
          FROM deduped WHERE event_time IS NOT NULL AND lower(trim(event_type)) = 'page_view'
                         AND user_id IS NOT NULL AND user_id NOT IN (FROM crawlers)),
baskets AS (SELECT DISTINCT user_id, day, substr(path, 4) AS product FROM paths WHERE regexp_matches(path, '^/p/[^/]+/[^/]+$')),
pairs AS (SELECT a.product, b.product AS related_product, count(*) AS baskets_together
          FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.day = b.day AND a.product <> b.product GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY baskets_together DESC, related_product) AS INTEGER) AS related_rank
           FROM pairs)
SELECT product, related_rank, related_product, baskets_together,
       baskets_together / (SELECT count(*) FROM baskets b WHERE b.product = ranked.product) AS share
FROM ranked WHERE related_rank <= 10
