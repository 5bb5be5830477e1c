-- uses: upstream_rows
WITH changed AS (SELECT services.* FROM upstream_rows WHERE source_table = 'services' AND is_changed),
found AS (
    SELECT
        *,
        (
            SELECT list(routes.id) FROM upstream_rows
            WHERE source_table = 'routes' AND routes.external_id = changed.external_route_id
        ) AS lines,
        (
            SELECT list(providers_services) FROM upstream_rows
            WHERE source_table = 'providers_services'
                AND providers_services.services_id = changed.id AND providers_services.status = 1
        ) AS crews
    FROM changed
)
SELECT
    * EXCLUDE (external_route_id, lines, crews, "return", tracking_lost, with_incidents),
    COLUMNS(['return', 'tracking_lost', 'with_incidents']) IS NOT DISTINCT FROM 1,
    lines[1] AS route_id,
    crews[1].vehicles_id AS vehicle,
    crews[1].providers_id AS provider,
    CASE
        WHEN lines IS NULL THEN 'no_route'
        WHEN len(lines) > 1 THEN 'several_routes'
        WHEN len(crews) > 1 THEN 'several_accepted'
    END AS reason
FROM found
