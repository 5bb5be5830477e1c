-- uses: stored_rows
WITH cells AS (SELECT table_name, content, unnest(json_keys(content)) AS column_name FROM stored_rows),
stored AS (
    SELECT
        table_name, column_name, table_name || '.' || column_name AS full_name,
        coalesce(
            content ->> column_name,
            if(full_name IN ('routes.circular', 'routes.on_demand', 'services.with_incidents'), 'false', NULL)
        ) AS value
    FROM cells
)
SELECT
    table_name, column_name,
    column_name = 'id' OR full_name IN ('services.route_id', 'sites.name', 'track_stops.track_id') AS is_required,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    if(
        column_name IN (
            'circular', 'on_demand', 'return', 'tracking_lost', 'with_incidents', 'site_crosselling', 'bypassed',
            'error', 'financiation', 'accept_financiation'
        ),
        count(*) FILTER (value = 'true'), NULL
    ) AS true_count
FROM stored GROUP BY table_name, column_name, full_name
