WITH events AS (
    SELECT DISTINCT
        ontime.id, route_id, bypassed, CAST(departure_timestamp AS DATE) AS service_date,
        date_sub('minute', service_date + to_seconds(stop_departure_hour), arrivaltime) AS delay
    FROM ontime JOIN services ON services.id = service_id WHERE departure_timestamp IS NOT NULL
)
SELECT
    route_id, service_date, count(*) AS event_count, count(delay) AS timed_count,
    count(*) FILTER (delay >= 5) AS late_count, count(*) FILTER (bypassed) AS bypassed_count,
    avg(delay) AS mean_delay_mins
FROM events GROUP BY ALL
