utm AS (
    SELECT *,
           CASE WHEN regexp_matches(q, '(?:^|&)utm_source=') THEN regexp_extract(q, '(?:^|&)utm_source=([^&#]*)', 1) END AS utm_source,
           CASE WHEN regexp_matches(q, '(?:^|&)utm_medium=') THEN regexp_extract(q, '(?:^|&)utm_medium=([^&#]*)', 1) END AS utm_medium,
           CASE WHEN regexp_matches(q, '(?:^|&)utm_campaign=') THEN regexp_extract(q, '(?:^|&)utm_campaign=([^&#]*)', 1) END AS utm_campaign
    FROM (SELECT *, regexp_extract(landing_url, '^[^?#]*\?([^#]*)', 1) AS q FROM sessions))
