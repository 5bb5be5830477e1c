-- uses: features_driver
WITH sums AS (
    SELECT
        driver_id, country_id, operator_id,
        2 * num_play_pressed_per_driver + num_play_10_mins_before_start_per_driver AS app,
        2 * num_services_without_driver_incident_bad_behavior_per_driver AS conduct,
        3 * num_pickup_stops_booked_executed_from_ontime_per_driver
            + num_pickup_stops_with_boardings_in_place_per_driver
            + 2 * num_services_started_on_time_per_driver AS execution
    FROM (SELECT driver_id, country_id, operator_id, coalesce(COLUMNS('^num_'), 0) FROM features_driver)
)
SELECT
    driver_id, country_id, operator_id, (app + conduct + execution) / 11 AS score_global,
    app / 3 AS score_app, conduct / 2 AS score_conduct, execution / 6 AS score_execution
FROM sums
