-- uses: features_service
SELECT
    assignation_id, service_id, timestamp,
    season_of_year, month_of_year, day_of_week, hour_of_day, driver_id, operator_id, route_id,
    coalesce(perc_pressed_play_driver, avg(perc_pressed_play_driver) OVER (), 0) AS perc_pressed_play_driver,
    CAST(num_past_services_driver AS DOUBLE) AS num_past_services_driver,
    coalesce(CAST(did_service_end_on_time AS VARCHAR), 'na') AS did_service_end_on_time,
    coalesce(CAST(did_service_start_on_time AS VARCHAR), 'na') AS did_service_start_on_time,
    coalesce(CAST(has_reserved_stops_executed AS VARCHAR), 'na') AS has_reserved_stops_executed,
    coalesce(CAST(is_play_pressed AS VARCHAR), 'na') AS is_play_pressed,
    timestamp >= '2023-12-15' AS is_last_month
FROM features_service
WHERE COLUMNS('_of_(year|week|day)$|^(driver|operator|route)_id$') IS NOT NULL
