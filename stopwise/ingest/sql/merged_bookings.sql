-- uses: changed_bookings
WITH fresh AS (SELECT * EXCLUDE (reason) FROM changed_bookings WHERE reason IS NULL)
FROM bookings ANTI JOIN fresh USING (id)
UNION ALL BY NAME
SELECT fresh.* FROM fresh LEFT JOIN bookings USING (id)
