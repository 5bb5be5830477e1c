-- uses: assigned_services
FROM assigned_services WHERE country_id = 73
