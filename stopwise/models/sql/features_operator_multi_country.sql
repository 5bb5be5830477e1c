-- uses: operator_shares
WITH shares AS (FROM operator_shares WHERE country_id IN (73, 41, 112)),
continuity AS (
    SELECT operator_id, country_id AS continuity_country_id, num_routes_driver_assignation_continuous_per_operator
    FROM shares WHERE num_routes_driver_assignation_continuous_per_operator IS NOT NULL
)
SELECT
    operator_id, country_id, continuity_country_id, COLUMNS('^num_services_'),
    continuity.num_routes_driver_assignation_continuous_per_operator
FROM shares LEFT JOIN continuity USING (operator_id)
