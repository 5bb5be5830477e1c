-- uses: upstream_rows
WITH site AS (SELECT sites.*, is_changed FROM upstream_rows WHERE source_table = 'sites'),
details AS (SELECT commuting_sites.*, is_changed FROM upstream_rows WHERE source_table = 'commuting_sites')
SELECT
    site.* EXCLUDE (commuting_site_id, is_changed),
    details.* EXCLUDE (id, group_circular_rates, is_changed),
    group_circular_rates IS NOT DISTINCT FROM 1 AS site_crosselling,
    CASE WHEN details.id IS NULL THEN 'no_details' WHEN name IS NULL THEN 'null_name' END AS reason
FROM site LEFT JOIN details ON details.id = commuting_site_id
WHERE site.is_changed OR details.is_changed
