-- uses: service_incident_lists
SELECT
    services.*, circular AS route_circular, country_id, country_name,
    coalesce(traffic_control_incident_code, '') AS codes
FROM services
JOIN routes ON routes.id = route_id
JOIN sites ON sites.id = primary_site
LEFT JOIN service_incident_lists ON service_id = services.id
