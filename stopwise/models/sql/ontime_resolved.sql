-- uses: resolved_events, valid_services
SELECT resolved_events.* FROM resolved_events JOIN valid_services USING (service_id)
