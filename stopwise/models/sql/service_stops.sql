-- uses: ontime_resolved, valid_services, stop_passenger_counts
SELECT
    id AS ontime_id, route_stop_id, stop_type_id, service_id, track_id, route_id, country_id,
    assigned_driver AS driver_id, mode,
    arrivaltime AS arrival_time_actual, stop_arrival_hour AS arrival_time_expected,
    departuretime AS departure_time_actual, stop_departure_hour AS departure_time_expected,
    date_sub('minute', stop_departure_hour, arrivaltime) AS mins_delay,
    coalesce(date_sub('minute', stop_departure_hour, departuretime), 0) AS mins_to_departure,
    CAST(NOT bypassed AS INT) AS is_stop_executed_from_ontime,
    CAST(stop_type_id < 3 AS INT) AS is_pickup_stop,
    passengers_expected, passengers_boarded, num_boardings_in_place,
    CAST(mins_delay < 5 AS INT) * CAST(stop_type_id = 3 OR mins_to_departure >= 0 AS INT) AS is_stop_on_time,
    CAST(passengers_expected IS NOT NULL AS INT) AS is_stop_reserved,
    CAST(passengers_boarded IS NOT NULL AS INT) AS has_stop_boardings,
    CAST(num_boardings_in_place > 0 AS INT) AS is_stop_executed_from_boardings
FROM ontime_resolved
JOIN valid_services USING (service_id, route_id)
LEFT JOIN stop_passenger_counts USING (service_id, route_stop_id)
