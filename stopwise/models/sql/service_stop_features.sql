-- uses: stop_votes
SELECT
    service_id,
    avg(surely_on_time) AS num_stops_on_time_per_service,
    max(is_stop_on_time) FILTER (stop_type_id = 1) AS did_service_start_on_time,
    max(is_stop_on_time) FILTER (stop_type_id = 3) AS did_service_end_on_time,
    avg(reserved_if_pickup) AS num_pickup_stops_with_reservations_per_service,
    avg(boarded_if_pickup) AS num_pickup_stops_with_boardings_per_service,
    avg(halted_if_reserved) AS num_pickup_stops_booked_executed_from_ontime_per_service,
    min(halted_if_reserved) AS has_reserved_stops_executed,
    avg(in_place_if_reserved) AS num_pickup_stops_booked_executed_from_boardings_per_service,
    avg(num_boardings_in_place) AS num_pickup_stops_with_boardings_in_place_per_service
FROM stop_votes GROUP BY service_id
