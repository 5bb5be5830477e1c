-- uses: changed_route_stops
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_route_stops WHERE reason IS NULL)
FROM route_stops ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN route_stops USING (id)
