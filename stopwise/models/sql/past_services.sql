-- uses: located_services
FROM located_services WHERE timestamp >= '2023-05-15' AND status IN (40, -50) AND NOT route_circular
