-- uses: changed_ontime
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_ontime WHERE reason IS NULL)
FROM ontime ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN ontime USING (id)
