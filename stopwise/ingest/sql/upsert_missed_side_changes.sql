-- uses: source_snapshot, upstream_rows
WITH side AS (
    SELECT 'routes' AS target_table, 'routes' AS own_table, stored.id, source_timestamp
    FROM upstream_rows JOIN routes AS stored ON stored.id = commuting_routes_data.route_id
    WHERE source_table = 'commuting_routes_data' AND is_changed
    UNION ALL
    SELECT 'services', 'services', stored.id, source_timestamp
    FROM upstream_rows JOIN services AS stored ON stored.id = providers_services.services_id
    WHERE source_table = 'providers_services' AND is_changed
    UNION ALL
    SELECT 'bookings', own.source_table, stored.id, plan.source_timestamp
    FROM bookings AS stored
    JOIN upstream_rows AS own ON own.routes_rates_user_plans.id = stored.id
    JOIN upstream_rows AS plan ON plan.user_plans.id = own.routes_rates_user_plans.user_plan_id
    WHERE own.source_table = 'routes_rates_user_plans' AND plan.source_table = 'user_plans' AND plan.is_changed
)
SELECT target_table, id, count(*) AS changed_rows, max(source_timestamp) AS last_source_timestamp
FROM side
WHERE NOT EXISTS (FROM source_snapshot WHERE source_table = own_table AND row_id = id AND is_changed)
GROUP BY ALL
