-- uses: upstream_rows
WITH changed AS (
    SELECT ticket_consumptions.* FROM upstream_rows WHERE source_table = 'ticket_consumptions' AND is_changed
),
ticket AS (SELECT tickets.* FROM upstream_rows WHERE source_table = 'tickets'),
booking AS (SELECT routes_rates_user_plans.* FROM upstream_rows WHERE source_table = 'routes_rates_user_plans'),
plan AS (SELECT user_plans.id FROM upstream_rows WHERE source_table = 'user_plans'),
rate AS (SELECT routes_rates.* FROM upstream_rows WHERE source_table = 'routes_rates'),
candidates AS (
    SELECT ticket.id AS ticket_id, list(booking.id) AS found
    FROM booking
    LEFT JOIN rate ON rate.id = routes_rate_id
    LEFT JOIN plan ON plan.id = booking.user_plan_id
    JOIN ticket ON if(
        route_rate_user_plan_id IS NULL,
        ticket.user_plan_id = plan.id AND ticket.route_id = rate.route_id,
        route_rate_user_plan_id = booking.id
    )
    GROUP BY ticket.id
)
SELECT
    changed.* EXCLUDE (ticket_id) REPLACE (error IS NOT DISTINCT FROM 1 AS error),
    found[1] AS booking_id,
    if(len(found) > 1, 'several_bookings', NULL) AS reason
FROM changed LEFT JOIN candidates USING (ticket_id)
