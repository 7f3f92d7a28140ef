WITH {{click_records}}
SELECT file_path, line_no, line, reason FROM json_checked WHERE reason IS NOT NULL
