WITH {{sessions}},
past AS (SELECT * FROM deduped WHERE user_id IS NOT NULL AND event_time < TIMESTAMP '2024-07-01'),
recent AS (SELECT user_id, count(DISTINCT session_start) AS n FROM sev
           WHERE event_time >= TIMESTAMP '2024-06-01' AND event_time < TIMESTAMP '2024-07-01' GROUP BY 1),
carts AS (SELECT user_id, count(*) AS n FROM past
          WHERE event_time >= TIMESTAMP '2024-04-02' AND lower(trim(event_type)) = 'add_to_cart' GROUP BY 1),
views AS (SELECT user_id, regexp_extract(page_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?/p/([^/?#]+)/[^/?#]+(?:[?#]|$)', 1) AS category
          FROM past WHERE lower(trim(event_type)) = 'page_view'),
favourite AS (SELECT user_id, category FROM views WHERE category <> '' GROUP BY 1, 2
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1)
SELECT c.customer_id, DATE '2024-07-01' AS feature_date, coalesce(r.n, 0) AS sessions_last_30d,
       coalesce(a.n, 0) AS cart_adds_90d, f.category AS preferred_category
FROM (SELECT DISTINCT customer_id FROM customer_dim) c
LEFT JOIN recent r ON CAST(r.user_id AS VARCHAR) = c.customer_id
LEFT JOIN carts a ON CAST(a.user_id AS VARCHAR) = c.customer_id
LEFT JOIN favourite f ON CAST(f.user_id AS VARCHAR) = c.customer_id
