-- uses: stored_rows
WITH links(child_table, child_column, parent_table) AS (
    VALUES
        ('routes', 'primary_site', 'sites'),
        ('services', 'route_id', 'routes'),
        ('route_stops', 'route_id', 'routes'),
        ('bookings', 'route_id', 'routes'),
        ('service_assignation', 'service_id', 'services'),
        ('traffic_control_incidents', 'service_id', 'services'),
        ('ontime', 'service_id', 'services'),
        ('ticket_consumptions', 'service_id', 'services'),
        ('ticket_consumptions', 'booking_id', 'bookings'),
        ('track_stops', 'stop_id', 'route_stops'),
        ('bookings', 'route_stop_id', 'route_stops'),
        ('ticket_consumptions', 'route_stop_id', 'route_stops'),
        ('ontime', 'stop_id', 'route_stops')
),
children AS (
    SELECT
        links.*,
        CAST(content ->> child_column AS BIGINT) AS wanted,
        if(child_column = 'stop_id' AND (content ->> 'mode') = 'track', 'track_stops', parent_table) AS wanted_in
    FROM links JOIN stored_rows ON table_name = child_table
)
SELECT
    child_table, child_column, parent_table, count(*) AS row_count, count(*) - count(wanted) AS null_rows,
    count(wanted) FILTER (id IS NULL) AS orphan_rows, count(DISTINCT wanted) FILTER (id IS NULL) AS orphan_keys
FROM children LEFT JOIN stored_rows ON table_name = wanted_in AND id = wanted
GROUP BY ALL
