WITH {{customer_records}}
SELECT * FROM raw_customers
