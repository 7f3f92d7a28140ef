CASE WHEN upper(substr(trim(region), 1, 1)) || lower(substr(trim(region), 2)) IN ('East', 'West', 'North', 'South')
     THEN upper(substr(trim(region), 1, 1)) || lower(substr(trim(region), 2)) ELSE 'Unknown' END
