-- uses: changed_ids, stored_rows
WITH targets AS (
    SELECT unnest([
        'routes', 'services', 'sites', 'bookings', 'ticket_consumptions', 'ontime', 'service_assignation',
        'traffic_control_incidents', 'route_stops', 'track_stops', 'route_config'
    ]) AS target_table
),
changes AS (
    SELECT *, EXISTS (FROM stored_rows WHERE table_name = target_table AND stored_rows.id = changed_ids.id) AS is_stored
    FROM changed_ids
),
counts AS (
    SELECT
        target_table,
        (SELECT count(*) FROM stored_rows WHERE table_name = target_table) AS rows_before,
        count(*) FILTER (reason IS NULL AND NOT is_stored) AS ids_inserted,
        count(*) FILTER (reason IS NULL AND is_stored) AS ids_updated,
        count(reason) AS ids_rejected
    FROM targets LEFT JOIN changes USING (target_table)
    GROUP BY target_table
)
SELECT *, rows_before + ids_inserted AS rows_after FROM counts
