-- uses: service_outlook, located_services
FROM service_outlook
WHERE driver_id IS NOT NULL AND timestamp > '2024-01-15' AND country_id = 73
    AND service_id IN (SELECT id FROM located_services WHERE status IN (10, 20) AND NOT route_circular)
