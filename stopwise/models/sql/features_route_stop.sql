-- uses: stop_votes
SELECT
    route_stop_id, country_id,
    avg(num_boardings_in_place) AS num_stops_boardings_in_place_per_stop,
    avg(halted_if_reserved) AS num_stops_with_reservations_executed_from_ontime_per_stop,
    avg(in_place_if_reserved) AS num_stops_with_reservations_executed_from_boardings_per_stop,
    avg(is_stop_on_time) AS num_stops_on_time_per_stop,
    avg(is_stop_reserved) AS num_stops_with_reservations_per_stop,
    avg(has_stop_boardings) AS num_stops_with_boardings_per_stop
FROM stop_votes GROUP BY ALL
