-- Instants are computed as UTC wall-clock times and returned with their zone.
WITH result AS (
    WITH {{next_run}}, {{definitions}},
    reg AS (SELECT feature_id, feature_name, description, data_type, source_table, transformation_summary,
                   update_frequency, quality_metrics, created_at AT TIME ZONE 'UTC' AS created_at,
                   last_updated_at AT TIME ZONE 'UTC' AS last_updated_at FROM feature_registry),
    {{catalog_after}}
    SELECT * FROM catalog_after
)
SELECT * REPLACE (timezone('UTC', "created_at") AS "created_at", timezone('UTC', "last_updated_at") AS "last_updated_at") FROM result
