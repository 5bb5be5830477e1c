-- uses: service_outlook, service_enriched, service_conduct_flags, service_stop_features
SELECT
    flags.service_id, flags.assignation_id, country_id, timestamp, route_id, driver_id, operator_id,
    CAST(flags.service_id IN (SELECT id FROM service_enriched WHERE holiday_description IS NULL) AS INT)
        AS is_no_holiday,
    flags.* EXCLUDE (service_id, assignation_id),
    stops.* EXCLUDE (service_id),
    outlook.* EXCLUDE (service_id, assignation_id, country_id, timestamp, route_id, driver_id, operator_id)
FROM service_conduct_flags AS flags
JOIN service_outlook AS outlook
    ON outlook.service_id = flags.service_id AND outlook.assignation_id IS NOT DISTINCT FROM flags.assignation_id
LEFT JOIN service_stop_features AS stops ON stops.service_id = flags.service_id
