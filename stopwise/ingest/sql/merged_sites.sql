-- uses: changed_sites
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_sites WHERE reason IS NULL)
FROM sites ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN sites USING (id)
