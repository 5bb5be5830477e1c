-- uses: changed_traffic_control_incidents
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_traffic_control_incidents WHERE reason IS NULL)
FROM traffic_control_incidents ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN traffic_control_incidents USING (id)
