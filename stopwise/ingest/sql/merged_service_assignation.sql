-- uses: changed_service_assignation
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_service_assignation WHERE reason IS NULL)
FROM service_assignation ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN service_assignation USING (id)
