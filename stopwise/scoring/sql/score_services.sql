-- uses: features_service
WITH sums AS (
    SELECT
        service_id, assignation_id,
        3 * num_stops_on_time_per_service + 2 * did_service_start_on_time + 2 * did_service_end_on_time AS punctuality,
        3 * has_reserved_stops_executed + is_play_pressed + is_track_recorded AS execution,
        2 * has_no_incident_bus_broke_down + has_no_incident_driver_bad_behavior AS incidents,
        is_driver_assigned + is_assignation_not_modified_1_hour_before_start / 2 AS staffing
    FROM (SELECT service_id, assignation_id, coalesce(COLUMNS('^(num|did|has|is)_'), 0) FROM features_service)
)
SELECT
    service_id, assignation_id, (punctuality + execution + incidents + staffing) / 16.5 AS score_global,
    punctuality / 7 AS score_punctuality, execution / 5 AS score_execution,
    incidents / 3 AS score_incidents, staffing / 1.5 AS score_assignment
FROM sums
