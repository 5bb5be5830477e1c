-- uses: upstream_rows
WITH changed AS (
    SELECT routes_rates_user_plans.* FROM upstream_rows WHERE source_table = 'routes_rates_user_plans' AND is_changed
),
plan AS (SELECT user_plans.* FROM upstream_rows WHERE source_table = 'user_plans'),
first_rate AS (SELECT routes_rates.* FROM upstream_rows WHERE source_table = 'routes_rates'),
second_rate AS (SELECT rates_routes.* FROM upstream_rows WHERE source_table = 'rates_routes')
SELECT
    changed.id, user_id, route_stop_id, route_stop_destination_id, status, price, credits,
    coalesce(route_id, routes_id) AS route_id,
    coalesce(first_rate.id, second_rate.id) AS route_rate,
    coalesce(start_timestamp, reservation_start) AS start_timestamp,
    coalesce(end_timestamp, reservation_end) AS end_timestamp,
    COLUMNS('financiation') IS NOT DISTINCT FROM 1,
    created AS created_at,
    modified AS modified_at,
    if(plan.id IS NULL, 'no_plan', NULL) AS reason
FROM changed
LEFT JOIN plan ON plan.id = user_plan_id
LEFT JOIN first_rate ON first_rate.id = routes_rate_id
LEFT JOIN second_rate ON second_rate.id = rate_route_id
