WITH {{deduped}}
SELECT regexp_extract(page_url, '^[^?#]*', 0) AS page, count(*) AS events, avg(duration_ms) AS avg_duration_ms,
       list_sort(list(duration_ms))[CAST(ceil(count(*) / 2.0) AS INTEGER)] AS median_duration_ms,
       max(duration_ms) AS max_duration_ms
FROM deduped WHERE page_url IS NOT NULL AND duration_ms >= 0
GROUP BY 1
