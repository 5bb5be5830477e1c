WITH loads (since, until) AS (
    VALUES (NULL, epoch_ms(TIMESTAMP '2024-01-15')), (epoch_ms(TIMESTAMP '2024-01-15'), epoch_ms(TIMESTAMP '2024-01-25'))
), feed AS (
    SELECT change_id, source_table, datastream_metadata.source_timestamp, to_json(change) -> source_table AS row
    FROM reporting_changes AS change
    UNION ALL
    SELECT change_id, source_table, datastream_metadata.source_timestamp, to_json(change) -> source_table
    FROM source_changes AS change
), types AS (
    SELECT DISTINCT source_table, regexp_extract(typeof(change), ' ' || source_table || ' STRUCT(\([^)]*\))', 1) AS fields
    FROM reporting_changes AS change
), visible AS (
    SELECT *, CAST(row ->> 'id' AS BIGINT) AS id FROM feed JOIN loads ON source_timestamp <= until WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY until, source_table, id ORDER BY source_timestamp DESC, change_id DESC) = 1
), lookups AS (
    SELECT site.until, 'companies' AS source_table, details.id AS asked, min(site.id) AS found
    FROM visible AS site JOIN visible AS details
        ON details.until = site.until AND details.id = CAST(site.row ->> 'commuting_site_id' AS BIGINT)
    WHERE site.source_table = 'sites' AND details.source_table = 'commuting_sites'
    GROUP BY ALL HAVING count(*) = 1
    UNION ALL
    SELECT ticket.until, 'reservations', ticket.id, booking.id
    FROM visible AS ticket JOIN visible AS booking
        ON booking.until = ticket.until AND booking.id = CAST(ticket.row ->> 'route_rate_user_plan_id' AS BIGINT)
    WHERE ticket.source_table = 'tickets' AND booking.source_table = 'routes_rates_user_plans'
), stored AS (
    FROM (SELECT *, CAST(coalesce(row ->> 'site_id', row ->> 'ticket_id') AS BIGINT) AS asked FROM visible)
    JOIN types USING (source_table)
    LEFT JOIN lookups USING (until, source_table, asked)
    WHERE coalesce(source_timestamp > since, true) AND CASE source_table
        WHEN 'companies' THEN CAST(found AS VARCHAR)
        WHEN 'reservations' THEN CAST(found AS VARCHAR)
        WHEN 'countries' THEN row ->> 'name'
        WHEN 'provinces' THEN row ->> 'country_id'
        WHEN 'sites_routes' THEN row ->> 'site_id'
        WHEN 'tracks' THEN row ->> 'route_id'
        WHEN 'route_track_points' THEN row ->> 'route_id'
        WHEN 'employees' THEN (row ->> 'company_id') || (row ->> 'user_id')
        ELSE '' END IS NOT NULL
    QUALIFY until = max(until) OVER (PARTITION BY source_table, id)
), cells AS (
    SELECT
        source_table, id, key,
        if(found IS NOT NULL AND key IN ('site_id', 'ticket_id'), CAST(found AS VARCHAR), row ->> key) AS value,
        CASE
            WHEN key LIKE '%_day' OR key IN ('is_available', 'door_to_door', 'active', 'primary', 'return') THEN 'FLAG'
            WHEN (source_table, key) = ('calendar_days', 'day') THEN 'DATE'
            WHEN (source_table, key) = ('tracks', 'time') THEN 'SECONDS'
            ELSE regexp_extract(fields, '[ (]"?' || key || '"? (\w+)', 1)
        END AS kind
    FROM (SELECT *, unnest(json_keys(row)) AS key FROM stored) WHERE key <> 'id'
)
SELECT
    source_table AS target_table, id,
    CASE
        WHEN key LIKE '%_day' THEN key[:3]
        WHEN source_table = 'companies' THEN coalesce(MAP {'latitude': 'lat', 'longitude': 'lng'}[key], key)
        WHEN (source_table, key) = ('traffic_control_errors', 'created_at') THEN 'created'
        ELSE coalesce(MAP {
            'firstname': 'first_name', 'type_rate_id': 'type_rate', 'ticket_id': 'booking_id',
            'data_last_modification': 'date_last_modification'}[key], key)
    END AS column_name,
    CASE kind
        WHEN 'BIGINT' THEN CAST(value AS BIGINT)
        WHEN 'SECONDS' THEN CAST(floor(epoch(CAST(CAST(value AS TIMESTAMP) AS TIME))) AS BIGINT)
    END AS integer_value,
    CASE kind WHEN 'DOUBLE' THEN CAST(value AS DOUBLE) END AS double_value,
    CASE kind WHEN 'FLAG' THEN value IS NOT DISTINCT FROM '1' END AS boolean_value,
    CASE kind WHEN 'VARCHAR' THEN value END AS string_value,
    CASE kind WHEN 'DATE' THEN CAST(CAST(value AS TIMESTAMP) AS DATE) END AS date_value,
    CASE kind WHEN 'TIMESTAMP' THEN CAST(if(source_table = 'master_stops', value[:10], value) AS TIMESTAMP) END
        AS timestamp_value
FROM cells WHERE value IS NOT NULL OR kind = 'FLAG'
