SELECT
    source_table,
    CAST(to_json(change) -> source_table ->> 'id' AS BIGINT) AS row_id,
    change_id,
    datastream_metadata.source_timestamp AS source_timestamp,
    source_timestamp > epoch_ms(TIMESTAMP '2024-01-15') AS is_changed
FROM source_changes AS change
WHERE row_id IS NOT NULL AND source_timestamp <= epoch_ms(TIMESTAMP '2024-01-25')
QUALIFY row_number() OVER (PARTITION BY source_table, row_id ORDER BY source_timestamp DESC, change_id DESC) = 1
