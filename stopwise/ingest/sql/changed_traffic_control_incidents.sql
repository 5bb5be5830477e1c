-- uses: upstream_rows
SELECT * RENAME (traffic_control_incident_code_id AS traffic_control_incident_code), CAST(NULL AS VARCHAR) AS reason
FROM (
    SELECT traffic_control_incidents.* FROM upstream_rows
    WHERE source_table = 'traffic_control_incidents' AND is_changed
)
