-- uses: upstream_rows
WITH changed AS (SELECT routes.* FROM upstream_rows WHERE source_table = 'routes' AND is_changed),
config AS (SELECT commuting_routes_data.* FROM upstream_rows WHERE source_table = 'commuting_routes_data')
SELECT
    * EXCLUDE (external_id) RENAME (invitation_code AS route_code),
    EXISTS (FROM config WHERE route_id = changed.id AND route_circular = 1) AS circular,
    EXISTS (FROM config WHERE route_id = changed.id AND config.on_demand = 1) AS on_demand,
    if((SELECT count(*) FROM config WHERE route_id = changed.id) > 1, 'several_configs', NULL) AS reason
FROM changed
