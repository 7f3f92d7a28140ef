csv_lines AS (
    SELECT file_path, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM signup_csv WHERE suffix(file_path, '.csv')),
csv_fields AS (
    SELECT *, CASE WHEN regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')
                   THEN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) END AS f
    FROM csv_lines WHERE line_no <> 1 AND line <> ''),
csv_values AS (
    SELECT file_path, line_no, line, len(f) AS n,
           CASE WHEN f[1] = '' THEN NULL WHEN f[1] LIKE '"%' THEN replace(substr(f[1], 2, length(f[1]) - 2), '""', '"') ELSE f[1] END AS customer_id,
           CASE WHEN f[2] = '' THEN NULL WHEN f[2] LIKE '"%' THEN replace(substr(f[2], 2, length(f[2]) - 2), '""', '"') ELSE f[2] END AS first_name,
           CASE WHEN f[3] = '' THEN NULL WHEN f[3] LIKE '"%' THEN replace(substr(f[3], 2, length(f[3]) - 2), '""', '"') ELSE f[3] END AS last_name,
           CASE WHEN f[4] = '' THEN NULL WHEN f[4] LIKE '"%' THEN replace(substr(f[4], 2, length(f[4]) - 2), '""', '"') ELSE f[4] END AS email,
           CASE WHEN f[5] = '' THEN NULL WHEN f[5] LIKE '"%' THEN replace(substr(f[5], 2, length(f[5]) - 2), '""', '"') ELSE f[5] END AS region,
           CASE WHEN f[6] = '' THEN NULL WHEN f[6] LIKE '"%' THEN replace(substr(f[6], 2, length(f[6]) - 2), '""', '"') ELSE f[6] END AS signup_date
    FROM csv_fields),
csv_dates AS (
    SELECT *, CASE WHEN regexp_matches(signup_date, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$')
                       THEN CAST(try_strptime(signup_date, '%Y/%m/%d') AS DATE)
                   WHEN regexp_matches(signup_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS sd
    FROM csv_values),
csv_checked AS (
    SELECT *, CASE WHEN n IS NULL OR n <> 6 THEN 'field_count'
                   WHEN customer_id IS NOT NULL
                        AND NOT (regexp_matches(customer_id, '^ *[+-]?[0-9]+ *$')
                                 AND TRY_CAST(trim(customer_id) AS BIGINT) IS NOT NULL) THEN 'customer_id'
                   WHEN signup_date IS NOT NULL AND sd IS NULL THEN 'signup_date' END AS reason
    FROM csv_dates),
raw_customers AS (
    SELECT CAST(trim(customer_id) AS BIGINT) AS customer_id, first_name, last_name, email, region,
           sd AS signup_date
    FROM csv_checked WHERE reason IS NULL)
