-- uses: features_operator
WITH sums AS (
    SELECT
        operator_id, country_id,
        num_services_vehicle_assigned_per_operator + 2 * num_services_driver_assigned_per_operator
            + num_services_assignation_not_modified_1_hour_before_start
            + 1.5 * num_routes_driver_assignation_continuous_per_operator AS staffing,
        4 * num_services_without_incident_service_not_performed
            + 2 * num_services_without_incident_bus_broke_down_per_operator
            + num_services_without_incident_no_play_unresponsive
            + num_services_without_incident_vehicle_in_bad_condition AS incidents
    FROM (SELECT operator_id, country_id, coalesce(COLUMNS('^num_'), 0) FROM features_operator)
)
SELECT
    operator_id, country_id, (staffing + incidents) / 13.5 AS score_global,
    staffing / 5.5 AS score_assignment, incidents / 8 AS score_incidents
FROM sums
