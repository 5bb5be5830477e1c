SELECT
    service_id, count(*) AS scan_count,
    count(*) FILTER (NOT error) AS passengers_boarded,
    count(*) FILTER (NOT error AND distance_route_stop <= 100) AS boarded_in_place,
    min(timestamp) FILTER (NOT error) AS first_boarding,
    max(timestamp) FILTER (NOT error) AS last_boarding
FROM (SELECT DISTINCT * FROM ticket_consumptions)
WHERE service_id IS NOT NULL GROUP BY service_id
