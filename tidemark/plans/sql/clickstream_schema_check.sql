WITH {{click_records}},
objects AS (SELECT file_path, line_no, line, ks FROM json_keyed WHERE doc_type = 'OBJECT'),
expected AS (
    SELECT unnest(['event_id', 'timestamp', 'event_type', 'page_url', 'user_id', 'duration_ms']) AS key_name,
           unnest(['string', 'string', 'string', 'string', 'integer', 'integer']) AS expected_type),
present AS (
    SELECT DISTINCT file_path, line_no, lower(e.key) AS key_name,
           CASE coalesce(json_type(e.value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
                ELSE 'decimal' END AS json_type
    FROM (SELECT file_path, line_no, unnest(map_entries(json_transform(line, '"MAP(VARCHAR, JSON)"'))) AS e FROM objects)),
missing AS (
    SELECT file_path, line_no, key_name, 'missing' AS json_type FROM objects, expected
    WHERE NOT list_contains(list_transform(ks, lambda k: lower(k)), key_name))
SELECT key_name, json_type, count(*) AS line_count, count(DISTINCT file_path) AS file_count, min(file_path) AS first_file,
       CASE WHEN expected_type IS NULL THEN 'extra' WHEN json_type IN (expected_type, 'null') THEN 'ok'
            WHEN json_type = 'missing' THEN 'missing' ELSE 'retyped' END AS status
FROM (FROM present UNION ALL FROM missing) LEFT JOIN expected USING (key_name)
GROUP BY key_name, json_type, expected_type
