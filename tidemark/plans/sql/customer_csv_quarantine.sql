WITH {{customer_records}}
SELECT file_path, line_no, line, reason FROM csv_checked WHERE reason IS NOT NULL
