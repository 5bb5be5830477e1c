-- uses: ontime_resolved
WITH ends AS (
    SELECT service_id, list(event ORDER BY stop_type_id, id) AS stops
    FROM ontime_resolved AS event WHERE stop_type_id <> 2 GROUP BY service_id
)
SELECT
    service_id,
    stops[1].stop_departure_hour AS service_departure_time_expected,
    stops[1].departuretime AS service_departure_time_actual,
    stops[-1].stop_arrival_hour AS service_arrival_time_expected,
    stops[-1].arrivaltime AS service_arrival_time_actual,
    date_diff('minute', service_departure_time_expected, service_departure_time_actual) AS start_delay_mins,
    date_diff('minute', service_arrival_time_expected, service_arrival_time_actual) AS end_delay_mins
FROM ends
