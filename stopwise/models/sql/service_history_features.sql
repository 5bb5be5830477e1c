-- uses: service_outlook, valid_services
SELECT service_id, assignation_id, COLUMNS('^(perc|num)_')
FROM service_outlook SEMI JOIN valid_services USING (service_id)
