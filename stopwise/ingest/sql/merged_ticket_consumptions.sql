-- uses: changed_ticket_consumptions
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_ticket_consumptions WHERE reason IS NULL)
FROM ticket_consumptions ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN ticket_consumptions USING (id)
