-- uses: features_route_stop
WITH sums AS (
    SELECT
        route_stop_id, country_id,
        3 * num_stops_on_time_per_stop AS punctuality,
        2 * num_stops_with_reservations_executed_from_ontime_per_stop + num_stops_boardings_in_place_per_stop
            AS execution,
        num_stops_with_reservations_per_stop + 1.5 * num_stops_with_boardings_per_stop AS demand
    FROM (SELECT route_stop_id, country_id, coalesce(COLUMNS('^num_'), 0) FROM features_route_stop)
)
SELECT
    route_stop_id, country_id, (punctuality + execution + demand) / 8.5 AS score_global,
    punctuality / 3 AS score_punctuality, execution / 3 AS score_execution, demand / 2.5 AS score_demand
FROM sums
