-- uses: changed_routes
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_routes WHERE reason IS NULL)
FROM routes ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN routes USING (id)
