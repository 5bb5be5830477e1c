WITH newest AS (
    SELECT providers_services.* FROM source_changes
    WHERE source_table = 'providers_services' AND providers_services.id IS NOT NULL
        AND datastream_metadata.source_timestamp > epoch_ms(TIMESTAMP '2024-01-15')
    QUALIFY row_number() OVER (
        PARTITION BY providers_services.id ORDER BY datastream_metadata.source_timestamp DESC, change_id DESC
    ) = 1
)
FROM service_assignation ANTI JOIN newest USING (id)
UNION ALL
SELECT id, providers_id, vehicles_id, drivers_id, services_id, status, created, modified FROM newest
