-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{click_records}}
    SELECT event_id, "timestamp", user_id, event_type, page_url, duration_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY file_path, line_no) AS rn
          FROM json_checked WHERE reason IS NULL AND event_id IS NOT NULL)
    WHERE rn = 1
)
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM result
