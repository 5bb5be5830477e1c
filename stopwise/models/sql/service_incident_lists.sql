WITH live AS (
    SELECT service_id, CAST(traffic_control_incident_code AS VARCHAR) AS code, message
    FROM traffic_control_incidents WHERE deleted_at IS NULL
)
SELECT
    service_id,
    coalesce(string_agg(DISTINCT code ORDER BY code), '') AS traffic_control_incident_code,
    coalesce(string_agg(DISTINCT message ORDER BY message), '') AS incident_message
FROM live GROUP BY service_id
