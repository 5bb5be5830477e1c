-- uses: past_services
SELECT
    past.id AS service_id, offer.id AS assignation_id, route_id, track_id, country_id, past.provider, past.status,
    error_type, timestamp, departure_timestamp, driver AS assigned_driver, offer.vehicle AS assigned_vehicle,
    offer.provider AS assigned_operator, offer.modified AS assignation_modified
FROM past_services AS past LEFT JOIN service_assignation AS offer ON offer.service_id = past.id
WHERE NOT contains(codes, '11')
