-- uses: changed_track_stops
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_track_stops WHERE reason IS NULL)
FROM track_stops ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN track_stops USING (id)
