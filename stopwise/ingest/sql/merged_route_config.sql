-- uses: upstream_rows
SELECT
    id, route_id, calendar_id, vinculation_route, date_init, date_finish,
    COLUMNS('^(mon|tue|wed|thu|fri|sat|sun)$') IS NOT DISTINCT FROM 1,
    updated_at, created_at
FROM (SELECT commuting_routes_data.* FROM upstream_rows WHERE source_table = 'commuting_routes_data' AND is_changed)
