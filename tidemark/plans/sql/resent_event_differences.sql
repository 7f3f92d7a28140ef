WITH {{click_records}},
{{deduped}},
landed AS (
    SELECT * FROM json_checked WHERE reason IS NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_path DESC, line_no DESC) = 1),
pairs AS (
    SELECT d.event_id, l.file_path, l.line_no, unnest([
        {'n': 'user_id', 's': CAST(d.user_id AS VARCHAR), 'l': CAST(l.user_id AS VARCHAR)},
        {'n': 'event_type', 's': d.event_type, 'l': l.event_type},
        {'n': 'page_url', 's': d.page_url, 'l': l.page_url},
        {'n': 'duration_ms', 's': CAST(d.duration_ms AS VARCHAR), 'l': CAST(l.duration_ms AS VARCHAR)},
        {'n': 'event_time', 's': strftime(d.event_time, '%Y-%m-%d %H:%M:%S'), 'l': strftime(l."timestamp", '%Y-%m-%d %H:%M:%S')}]) AS v
    FROM deduped d JOIN landed l USING (event_id))
SELECT event_id, v.n AS column_name, v.s AS stored_value, v.l AS landed_value, file_path, line_no
FROM pairs WHERE v.s IS DISTINCT FROM v.l
