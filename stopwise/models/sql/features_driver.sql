-- uses: features_service
SELECT
    own.driver_id, own.country_id, own.operator_id,
    avg(is_play_pressed) AS num_play_pressed_per_driver,
    avg(is_play_10_mins_before_start) AS num_play_10_mins_before_start_per_driver,
    avg(has_no_incident_driver_bad_behavior) AS num_services_without_driver_incident_bad_behavior_per_driver,
    avg(COLUMNS('^(num_pickup_stops_booked.*)_per_service$')) AS '\1_per_driver',
    avg(COLUMNS('^(num_pickup_stops_with_boardings.*)_per_service$')) AS '\1_per_driver',
    avg(did_service_start_on_time) AS num_services_started_on_time_per_driver
FROM (SELECT service_id, driver_id, country_id, operator_id FROM features_service WHERE driver_id IS NOT NULL) AS own
JOIN features_service USING (service_id)
GROUP BY own.driver_id, own.country_id, own.operator_id
