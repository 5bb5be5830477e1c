WITH watched AS (SELECT CAST(unnest([2, 3, 4, 5, 6, 7, 11]) AS BIGINT) AS code),
live AS (
    SELECT service_id, traffic_control_incident_code AS seen
    FROM traffic_control_incidents WHERE deleted_at IS NULL AND service_id IS NOT NULL
)
SELECT
    code, count(DISTINCT service_id) FILTER (seen = code) AS exact_services,
    count(DISTINCT service_id) AS substring_services, substring_services - exact_services AS extra_services,
    coalesce(array_to_string(list(DISTINCT seen ORDER BY seen) FILTER (seen <> code), ','), '') AS other_codes
FROM watched LEFT JOIN live ON contains(CAST(seen AS VARCHAR), CAST(code AS VARCHAR))
GROUP BY code
