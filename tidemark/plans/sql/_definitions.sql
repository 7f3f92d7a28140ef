defs AS (
    SELECT * FROM (VALUES
        ('days_since_signup', 'Number of days since customer signed up', 'INTEGER', 'dim_customer',
         'DATEDIFF(current_date, signup_date)', 'daily', 'null_pct = 0, value_range: 0+'),
        ('days_since_last_activity', 'Days since last recorded click event', 'INTEGER', 'fact_click_events',
         'DATEDIFF(current_date, MAX(event_time)) grouped by customer_id', 'daily', 'null_pct < 5%'))
        AS t(feature_name, description, data_type, source_table, transformation_summary, update_frequency,
             quality_metrics))
