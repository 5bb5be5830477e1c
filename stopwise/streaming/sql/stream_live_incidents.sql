WITH newest AS (
    SELECT traffic_control_incidents.* FROM source_changes
    WHERE source_table = 'traffic_control_incidents' AND traffic_control_incidents.id IS NOT NULL
        AND datastream_metadata.source_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY traffic_control_incidents.id ORDER BY datastream_metadata.source_timestamp DESC, change_id DESC
    ) = 1
)
SELECT
    service_id, count(*) AS live_incidents, coalesce(string_agg(DISTINCT code ORDER BY code), '') AS codes,
    contains(codes, '11') AS is_excluded
FROM (SELECT *, CAST(traffic_control_incident_code_id AS VARCHAR) AS code FROM newest)
WHERE deleted_at IS NULL AND service_id IS NOT NULL GROUP BY service_id
