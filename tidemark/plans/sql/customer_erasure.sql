WITH {{customer_records}},
person AS (SELECT lower(trim(email)) AS email FROM customer_dim WHERE email IS NOT NULL
           GROUP BY 1 ORDER BY count(DISTINCT customer_id) DESC, 1 LIMIT 1),
ids AS (SELECT customer_id AS id FROM customer_dim WHERE lower(trim(email)) IN (FROM person)
        UNION SELECT CAST(customer_id AS VARCHAR) FROM raw_customers WHERE lower(trim(email)) IN (FROM person)),
csv_parts AS (SELECT regexp_extract_all(',' || rtrim(line, chr(13)), ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f FROM signup_csv),
csv_plain AS (SELECT trim(trim(f[1], '"')) AS id, lower(trim(trim(f[4], '"'))) AS email FROM csv_parts),
users AS (SELECT unnest(map_entries(json_transform(line, '"MAP(VARCHAR, JSON)"'))) AS e
          FROM (SELECT line FROM click_json WHERE json_valid(line)) WHERE json_type(line) = 'OBJECT')
SELECT 'customer_dim' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_id IN (FROM ids)) AS rows_erased
FROM customer_dim
UNION ALL SELECT 'feature_snapshots', count(*), count(*) FILTER (WHERE customer_id IN (FROM ids)) FROM feature_snapshots
UNION ALL SELECT 'click_facts', count(*), count(*) FILTER (WHERE CAST(user_id AS VARCHAR) IN (FROM ids)) FROM click_facts
UNION ALL SELECT 'signup_csv', count(*), count(*) FILTER (WHERE id IN (FROM ids) OR email IN (FROM person)) FROM csv_plain
UNION ALL SELECT 'click_json', (SELECT count(*) FROM click_json),
                 count(*) FILTER (WHERE lower(e.key) = 'user_id' AND json_extract_string(e.value, '$') IN (FROM ids)) FROM users
