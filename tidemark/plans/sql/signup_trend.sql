WITH r AS (SELECT customer_id, min(signup_date) AS sd, min({{clean_region}}) AS region
           FROM customer_dim GROUP BY 1 HAVING min(signup_date) IS NOT NULL)
SELECT sd - CAST(isodow(sd) - 1 AS INTEGER) AS week_start, region, count(*) AS signups
FROM r GROUP BY 1, 2
