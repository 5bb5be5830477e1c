SELECT
    event.id, service_id, services.route_id, mode,
    if(mode = 'track', on_track.stop_id, on_route.id) AS route_stop_id,
    on_track.id AS track_stop_id,
    if(mode = 'track', on_track.stop_type_id, on_route.stop_type_id) AS stop_type_id,
    arrivaltime, departuretime, event.status, bypassed, COLUMNS('^(arrival|departure)(lat|lng|distance)$'),
    date_trunc('day', departure_timestamp) + to_seconds(COLUMNS('^stop_.*_hour$')),
    created_at, updated_at
FROM ontime AS event
JOIN services ON services.id = service_id
LEFT JOIN route_stops AS on_route ON on_route.id = event.stop_id
LEFT JOIN track_stops AS on_track ON on_track.id = event.stop_id
WHERE route_stop_id IS NOT NULL AND if(mode = 'track', on_track.stop_type_id, on_route.stop_type_id) BETWEEN 1 AND 3
