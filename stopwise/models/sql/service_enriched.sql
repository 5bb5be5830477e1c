-- uses: valid_services, located_services, service_incident_lists, passenger_list, route_nearest_city
SELECT
    own.* EXCLUDE (route_circular, country_id, country_name, codes),
    assignation_id, assigned_driver, assigned_vehicle, assigned_operator, route_circular, own.country_id, country_name,
    assignation_modified, traffic_control_incident_code, incident_message,
    (SELECT nullif(count(*), 0) FROM passenger_list AS seat WHERE seat.service_id = own.id) AS passengers_expected,
    (
        SELECT nullif(count(*), 0) FROM ticket_consumptions AS scan WHERE scan.service_id = own.id AND NOT error
    ) AS passengers_boarded,
    service_approx_lat, service_approx_lng, nearest_city,
    (
        SELECT min(day.description) FROM (SELECT city, unnest(holidays) AS day FROM city_coordinates)
        WHERE city = nearest_city AND day.date = CAST(own.timestamp AS DATE)
    ) AS holiday_description
FROM valid_services
LEFT JOIN service_incident_lists USING (service_id)
LEFT JOIN route_nearest_city USING (route_id)
JOIN located_services AS own ON own.id = service_id
