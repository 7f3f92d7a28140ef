SELECT {{clean_region}} AS region, count(DISTINCT customer_id) AS customers, count(*) AS row_count,
       count(*) FILTER (WHERE region IS NULL OR region <> {{clean_region}}) AS cleaned_rows
FROM customer_dim
GROUP BY 1
