WITH {{click_records}},
per_file AS (
    SELECT file_path, count(*) AS lines,
           count(*) FILTER (WHERE regexp_matches(line, '^\s*$')) AS blank
    FROM click_json GROUP BY 1),
valid AS (SELECT file_path, count(*) FILTER (WHERE reason IS NULL) AS valid,
                 count(*) FILTER (WHERE reason IS NULL AND event_id IS NULL) AS null_event_id
          FROM json_checked GROUP BY 1)
SELECT p.file_path, p.lines, p.blank, COALESCE(v.valid, 0) AS valid,
       p.lines - p.blank - COALESCE(v.valid, 0) AS rejected, COALESCE(v.null_event_id, 0) AS null_event_id,
       CASE WHEN p.lines - p.blank > 0 THEN (p.lines - p.blank - COALESCE(v.valid, 0)) / (p.lines - p.blank) END
           AS reject_share
FROM per_file p LEFT JOIN valid v USING (file_path)
