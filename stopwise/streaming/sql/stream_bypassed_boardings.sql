SELECT DISTINCT
    event.id AS ontime_id, scan.id AS boarding_id, service_id, route_stop_id, arrivaltime,
    timestamp AS boarding_timestamp
FROM ontime AS event
JOIN ticket_consumptions AS scan USING (service_id)
LEFT JOIN track_stops ON track_stops.id = event.stop_id
WHERE bypassed AND NOT error AND distance_route_stop <= 100
    AND route_stop_id = if(mode = 'track', track_stops.stop_id, event.stop_id)
