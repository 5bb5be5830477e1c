-- uses: upstream_rows
SELECT * RENAME (external_stop_id AS ag_stop), CAST(NULL AS VARCHAR) AS reason
FROM (SELECT route_stops.* FROM upstream_rows WHERE source_table = 'route_stops' AND is_changed)
