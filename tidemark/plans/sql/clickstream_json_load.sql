-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{click_records}}
    SELECT * FROM raw_clickstream
)
SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp") FROM result
