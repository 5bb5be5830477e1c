-- uses: located_services, valid_services, service_conduct_flags, stop_votes
-- What is known in advance about every service and assignment, looked up row by row.
WITH asked AS (
    SELECT
        own.id AS service_id, offer.id AS assignation_id, country_id, timestamp, route_id,
        driver AS driver_id, offer.provider AS operator_id,
        ['winter', 'spring', 'summer', 'autumn'][quarter(timestamp + INTERVAL 1 MONTH)] AS season_of_year,
        CAST(month(timestamp) AS INT) AS month_of_year,
        CAST(dayofweek(timestamp) + 1 AS INT) AS day_of_week,
        CAST(hour(departure_timestamp) AS INT) AS hour_of_day
    FROM located_services AS own LEFT JOIN service_assignation AS offer ON offer.service_id = own.id
),
runs AS (
    SELECT assigned_driver AS who, CAST(timestamp AS DATE) AS day, is_play_pressed
    FROM valid_services JOIN (SELECT DISTINCT service_id, is_play_pressed FROM service_conduct_flags) USING (service_id)
),
stops AS (
    SELECT
        driver_id AS who, route_id AS line, CAST(departure_time_expected AS DATE) AS day,
        surely_on_time, halted_if_reserved
    FROM stop_votes
)
SELECT
    * EXCLUDE (today),
    (SELECT avg(is_play_pressed) FROM runs WHERE who = driver_id AND today - day BETWEEN 1 AND 30)
        AS perc_pressed_play_driver,
    (SELECT count(*) FROM runs WHERE who = driver_id AND day < today) AS num_past_services_driver,
    (SELECT avg(surely_on_time) FROM stops WHERE who = driver_id AND today - day BETWEEN 1 AND 30)
        AS perc_stop_on_time_driver,
    (SELECT avg(halted_if_reserved) FROM stops WHERE who = driver_id AND today - day BETWEEN 1 AND 30)
        AS perc_reserved_stop_executed_from_on_time_driver,
    (SELECT avg(halted_if_reserved) FROM stops WHERE line = route_id AND day < today)
        AS perc_reserved_stop_executed_from_on_time_route
FROM (SELECT *, CAST(timestamp AS DATE) AS today FROM asked)
