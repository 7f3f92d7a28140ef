catalog_after AS (
    SELECT r.feature_id, r.feature_name,
           CASE WHEN d.feature_name IS NOT NULL THEN d.description ELSE r.description END AS description,
           CASE WHEN d.feature_name IS NOT NULL THEN d.data_type ELSE r.data_type END AS data_type,
           CASE WHEN d.feature_name IS NOT NULL THEN d.source_table ELSE r.source_table END AS source_table,
           CASE WHEN d.feature_name IS NOT NULL THEN d.transformation_summary ELSE r.transformation_summary END
               AS transformation_summary,
           CASE WHEN d.feature_name IS NOT NULL THEN d.update_frequency ELSE r.update_frequency END AS update_frequency,
           CASE WHEN d.feature_name IS NOT NULL THEN d.quality_metrics ELSE r.quality_metrics END AS quality_metrics,
           r.created_at,
           CASE WHEN d.feature_name IS NOT NULL THEN clock.run_ts ELSE r.last_updated_at END AS last_updated_at
    FROM reg r LEFT JOIN defs d ON d.feature_name = r.feature_name, clock
    UNION ALL
    SELECT CAST(('0x' || substr(md5(d.feature_name), 1, 15))::UBIGINT AS BIGINT), d.feature_name, d.description,
           d.data_type, d.source_table, d.transformation_summary, d.update_frequency, d.quality_metrics,
           clock.run_ts, CAST(NULL AS TIMESTAMP)
    FROM defs d, clock WHERE d.feature_name NOT IN (SELECT feature_name FROM reg))
