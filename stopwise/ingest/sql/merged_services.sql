-- uses: changed_services
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_services WHERE reason IS NULL)
FROM services ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN services USING (id)
