json_lines AS (
    SELECT file_path, line_no, line FROM click_json WHERE NOT regexp_matches(line, '^\s*$')),
json_docs AS (
    SELECT *, CASE WHEN json_valid(line) THEN json_type(line) END AS doc_type FROM json_lines),
json_keyed AS (
    SELECT *, CASE WHEN doc_type = 'OBJECT' THEN json_keys(line) END AS ks FROM json_docs),
json_maps AS (
    SELECT *, CASE WHEN doc_type = 'OBJECT'
                        AND len(ks) = len(list_distinct(list_transform(ks, lambda k: lower(k))))
                   THEN map_from_entries(list_transform(map_entries(json_transform(line, '"MAP(VARCHAR, JSON)"')),
                                                        lambda e: {'key': lower(e.key), 'value': e.value})) END AS m
    FROM json_keyed),
json_values AS (
    SELECT file_path, line_no, line, doc_type, ks, m,
           m['event_id'] AS j_event_id, m['timestamp'] AS j_ts, m['user_id'] AS j_user,
           m['event_type'] AS j_type, m['page_url'] AS j_url, m['duration_ms'] AS j_dur
    FROM json_maps),
json_typed AS (
    SELECT *,
           CASE WHEN json_type(j_ts) = 'VARCHAR'
                     AND regexp_matches(json_extract_string(j_ts, '$'),
                         '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)$')
                THEN TRY_CAST(json_extract_string(j_ts, '$') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS v_ts,
           CASE WHEN json_type(j_user) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j_user AS BIGINT)
                WHEN json_type(j_user) = 'VARCHAR' AND regexp_matches(json_extract_string(j_user, '$'), '^[0-9]+$')
                THEN TRY_CAST(json_extract_string(j_user, '$') AS BIGINT) END AS v_user,
           CASE WHEN json_type(j_dur) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j_dur AS BIGINT)
                WHEN json_type(j_dur) = 'VARCHAR' AND regexp_matches(json_extract_string(j_dur, '$'), '^[0-9]+$')
                THEN TRY_CAST(json_extract_string(j_dur, '$') AS BIGINT) END AS v_dur
    FROM json_values),
json_checked AS (
    SELECT file_path, line_no, line,
           CASE WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'json'
                WHEN m IS NULL THEN 'duplicate_key'
                WHEN j_ts IS NOT NULL AND v_ts IS NULL THEN 'timestamp'
                WHEN j_user IS NOT NULL AND v_user IS NULL THEN 'user_id'
                WHEN j_dur IS NOT NULL AND v_dur IS NULL THEN 'duration_ms'
                WHEN (j_event_id IS NOT NULL AND json_type(j_event_id) <> 'VARCHAR')
                  OR (j_type IS NOT NULL AND json_type(j_type) <> 'VARCHAR')
                  OR (j_url IS NOT NULL AND json_type(j_url) <> 'VARCHAR') THEN 'type' END AS reason,
           json_extract_string(j_event_id, '$') AS event_id, v_ts AS "timestamp", v_user AS user_id,
           json_extract_string(j_type, '$') AS event_type, json_extract_string(j_url, '$') AS page_url,
           v_dur AS duration_ms
    FROM json_typed),
raw_clickstream AS (
    SELECT event_id, "timestamp", user_id, event_type, page_url, duration_ms
    FROM json_checked WHERE reason IS NULL)
