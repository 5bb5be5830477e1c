-- uses: assigned_services, located_services
WITH findings AS (
    SELECT
        service_id, assignation_id,
        date_diff('minute', reported_departure_timestamp, own.departure_timestamp) BETWEEN 10 AND 60
            AS is_play_10_mins_before_start,
        (date_sub('minute', assignation_modified, own.departure_timestamp) BETWEEN 5 AND 60) IS NOT TRUE
            AS is_assignation_not_modified_1_hour_before_start,
        assigned_vehicle IS NOT NULL AS is_vehicle_assigned,
        assigned_driver IS NOT NULL AS is_driver_assigned,
        NOT contains(codes, '2') AS has_no_incident_driver_bad_behavior,
        NOT contains(codes, '3') AS has_no_incident_bus_broke_down,
        NOT contains(codes, '4') AS has_no_incident_no_play_unresponsive,
        NOT contains(codes, '5') AS has_no_incident_delayed_15,
        NOT contains(codes, '6') AS has_no_incident_vehicle_in_bad_condition,
        (TRY_CAST(status_info AS JSON) ->> 'tracking') = 'true' AS is_track_recorded,
        own.status <> -40 AND (own.status NOT IN (-50, -60) OR own.error_type IS NULL) AS is_play_pressed,
        (TRY_CAST(status_info AS JSON) ->> 'play_service') = 'true' AS is_play_pressed_from_status_info
    FROM assigned_services JOIN located_services AS own ON own.id = service_id
)
SELECT service_id, assignation_id, CAST(COLUMNS('^(is|has)_') IS TRUE AS INT) FROM findings
