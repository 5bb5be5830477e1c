-- uses: stop_votes, service_enriched, service_endpoints
SELECT
    stop_votes.route_id, stop_votes.country_id,
    avg(halted_if_reserved) AS num_pickup_stops_booked_executed_from_ontime_per_route,
    avg(in_place_if_reserved) AS num_pickup_stops_booked_executed_from_boardings_per_route,
    avg(is_stop_on_time) AS num_stops_on_time_per_route,
    avg(reserved_if_pickup) AS num_pickup_stops_with_reservations_per_route,
    avg(boarded_if_pickup) AS num_pickup_stops_with_boardings_per_route,
    avg(in_place_if_pickup) AS num_pickup_stops_with_boardings_in_place_per_route,
    avg(service_enriched.passengers_expected / nullif(pax, 0)) AS route_expected_occupancy,
    avg(CAST(start_delay_mins > 5 AS INT)) AS num_did_service_start_on_time,
    avg(CAST(end_delay_mins > 5 AS INT)) AS num_did_service_end_on_time
FROM stop_votes LEFT JOIN service_endpoints USING (service_id) JOIN service_enriched ON id = service_id
GROUP BY ALL
