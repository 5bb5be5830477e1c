-- uses: features_route
WITH sums AS (
    SELECT
        route_id, country_id,
        5 * num_stops_on_time_per_route - num_did_service_start_on_time / 2 - num_did_service_end_on_time
            AS punctuality,
        3 * num_pickup_stops_booked_executed_from_ontime_per_route + num_pickup_stops_with_boardings_in_place_per_route
            AS execution,
        2 * route_expected_occupancy + num_pickup_stops_with_reservations_per_route AS demand,
        punctuality + execution + demand AS total
    FROM (SELECT route_id, country_id, coalesce(COLUMNS('^num_|occupancy'), 0) FROM features_route)
)
SELECT
    route_id, country_id,
    if(abs(total / 10.5) <= 1e-9, 0, total / 10.5) AS score_global,
    if(abs(punctuality / 3.5) <= 1e-9, 0, punctuality / 3.5) AS score_punctuality,
    execution / 4 AS score_execution, demand / 3 AS score_demand
FROM sums
