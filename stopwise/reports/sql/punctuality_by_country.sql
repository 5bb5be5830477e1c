-- uses: resolved_events, located_services
WITH judged AS (
    SELECT DISTINCT
        event.id, country_id, stop_type_id,
        MAP {73: 5, 41: 10, 112: 15}[country_id] AS delay_limit,
        date_sub('minute', stop_departure_hour, arrivaltime) AS delay,
        CASE
            WHEN delay IS NULL OR (stop_type_id = 3 AND delay_limit IS NULL) THEN 'unknown'
            WHEN delay >= delay_limit THEN 'failed'
            WHEN stop_type_id < 3 AND date_sub('minute', stop_departure_hour, departuretime) < 0 THEN 'failed'
            ELSE 'on time'
        END AS verdict
    FROM resolved_events AS event JOIN located_services AS own ON own.id = service_id
)
SELECT
    country_id, stop_type_id, delay_limit, count(*) AS event_count,
    count(*) FILTER (verdict = 'on time') AS on_time_count,
    count(*) FILTER (verdict = 'failed') AS failed_count,
    count(*) FILTER (verdict = 'unknown') AS unknown_count
FROM judged GROUP BY ALL
