WITH offsets AS (
    SELECT DISTINCT
        event.id, service_id, stop_departure_hour, departure_timestamp,
        seconds_until_departure * 1000000 AS on_track,
        epoch_us(end_timestamp) - min(epoch_us(end_timestamp)) OVER (PARTITION BY service_id) AS on_route
    FROM ontime AS event
    JOIN services ON services.id = service_id
    LEFT JOIN route_stops ON route_stops.id = if(mode = 'route', event.stop_id, NULL)
    LEFT JOIN track_stops ON track_stops.id = if(mode = 'track', event.stop_id, NULL)
)
SELECT
    id, service_id,
    departure_timestamp + to_microseconds(if(on_route <= 86400000000, on_route, on_track)) AS estimated_departure,
    coalesce(date_trunc('day', estimated_departure) + to_seconds(stop_departure_hour), estimated_departure)
        AS planned_departure,
    stop_departure_hour IS NULL AND estimated_departure IS NOT NULL AS is_reconstructed
FROM offsets
