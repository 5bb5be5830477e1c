-- uses: stored_rows
WITH judged AS (
    SELECT
        table_name, id,
        count(*) OVER same_id > 1 AS is_repeated,
        count(DISTINCT content) OVER same_id > 1 AS is_conflicting,
        coalesce(MAP {'services': 'route_id', 'sites': 'name', 'track_stops': 'track_id'}[table_name], 'id')
            AS required,
        id IS NULL OR (content ->> required) IS NULL AS is_incomplete
    FROM stored_rows WINDOW same_id AS (PARTITION BY table_name, id)
)
SELECT
    table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT id) FILTER (is_repeated) AS repeated_ids, count(id) - distinct_ids AS surplus_rows,
    count(DISTINCT id) FILTER (is_conflicting) AS conflicting_ids, count(*) FILTER (is_incomplete) AS missing_required,
    repeated_ids + missing_required = 0 AS passed
FROM judged GROUP BY table_name
