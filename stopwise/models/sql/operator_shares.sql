-- uses: assigned_services, conduct_everywhere, located_services
WITH route_crews AS (
    SELECT provider AS operator_id, country_id, route_id, count(DISTINCT assigned_driver) <= 2 AS is_steady
    FROM assigned_services WHERE departure_timestamp >= '2023-11-15' GROUP BY ALL
)
SELECT
    provider AS operator_id, country_id,
    avg(is_vehicle_assigned) AS num_services_vehicle_assigned_per_operator,
    avg(is_driver_assigned) AS num_services_driver_assigned_per_operator,
    avg(is_assignation_not_modified_1_hour_before_start) AS num_services_assignation_not_modified_1_hour_before_start,
    avg(CAST(NOT contains(codes, '7') AS INT)) AS num_services_without_incident_service_not_performed,
    avg(has_no_incident_bus_broke_down) AS num_services_without_incident_bus_broke_down_per_operator,
    avg(has_no_incident_no_play_unresponsive) AS num_services_without_incident_no_play_unresponsive,
    avg(has_no_incident_vehicle_in_bad_condition) AS num_services_without_incident_vehicle_in_bad_condition,
    (
        SELECT avg(CAST(is_steady AS INT)) FROM route_crews
        WHERE route_crews.operator_id = duty.provider AND route_crews.country_id = duty.country_id
    ) AS num_routes_driver_assignation_continuous_per_operator
FROM assigned_services AS duty
JOIN conduct_everywhere AS flags
    ON flags.service_id = duty.service_id AND flags.assignation_id IS NOT DISTINCT FROM duty.assignation_id
JOIN (SELECT id, codes FROM located_services) ON id = duty.service_id
WHERE provider IS NOT NULL
GROUP BY provider, country_id
