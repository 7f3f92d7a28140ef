WITH {{deduped}},
paths AS (SELECT user_id, lower(trim(event_type)) AS et,
                 regexp_extract(regexp_extract(page_url, '^[^?#]*', 0),
                                '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?(.*)$', 1) AS path
          FROM deduped WHERE page_url IS NOT NULL),
p AS (SELECT user_id, et, regexp_extract(path, '^/p/([^/]+)/([^/]+)$', 1) AS category,
             regexp_extract(path, '^/p/([^/]+)/([^/]+)$', 2) AS product
      FROM paths WHERE regexp_matches(path, '^/p/[^/]+/[^/]+$')),
pp AS (SELECT category, product, count(*) FILTER (WHERE et = 'page_view') AS v FROM p GROUP BY 1, 2),
top AS (SELECT category, first(product ORDER BY v DESC, product) AS top_product, count(*) AS products
        FROM pp WHERE v > 0 GROUP BY 1),
tot AS (SELECT category, count(*) FILTER (WHERE et = 'page_view') AS product_views,
               count(DISTINCT user_id) FILTER (WHERE et = 'page_view') AS viewers
        FROM p GROUP BY 1)
SELECT tot.category, tot.product_views, COALESCE(top.products, 0) AS products, top.top_product, tot.viewers
FROM tot LEFT JOIN top USING (category)
