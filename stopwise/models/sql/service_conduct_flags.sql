-- uses: conduct_everywhere, valid_services
FROM conduct_everywhere SEMI JOIN valid_services USING (service_id)
