-- uses: past_services
WITH listed AS (
    FROM past_services
    WHERE country_id = 73 AND NOT EXISTS (
        FROM traffic_control_incidents
        WHERE deleted_at IS NULL AND traffic_control_incident_code = 11
            AND coalesce(service_id = past_services.id, true)
    )
),
seats AS (
    SELECT
        pass.id AS booking_id, listed.id AS service_id, route_id, route_stop_id AS reservation_route_stop_id,
        pass.status AS booking_status, listed.status AS service_status
    FROM listed JOIN bookings AS pass USING (route_id)
    WHERE start_timestamp <= timestamp AND timestamp <= end_timestamp
),
boardings AS (
    SELECT
        booking_id, service_id, id AS boarding_id, timestamp AS boarding_timestamp,
        route_stop_id AS boarding_route_stop_id, distance_route_stop AS boarding_distance_to_stop
    FROM ticket_consumptions WHERE NOT error
)
SELECT row_number() OVER (ORDER BY booking_id, service_id, boarding_id) AS reservation_id, *
FROM seats LEFT JOIN boardings USING (booking_id, service_id)
