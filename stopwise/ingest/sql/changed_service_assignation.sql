-- uses: upstream_rows
SELECT
    * RENAME (providers_id AS provider, vehicles_id AS vehicle, drivers_id AS driver, services_id AS service_id),
    CAST(NULL AS VARCHAR) AS reason
FROM (SELECT providers_services.* FROM upstream_rows WHERE source_table = 'providers_services' AND is_changed)
