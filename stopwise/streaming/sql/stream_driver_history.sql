WITH duties AS (
    SELECT driver, CAST(timestamp AS DATE) AS day, CAST(services.status = 40 OR error_type IS NULL AS INT) AS pressed
    FROM services JOIN service_assignation ON service_id = services.id
    WHERE driver IS NOT NULL AND timestamp IS NOT NULL AND services.status IN (40, -50)
)
SELECT
    *,
    (SELECT count(*) FROM duties WHERE driver = driver_id AND day < service_date) AS num_past_services_driver,
    (SELECT avg(pressed) FROM duties WHERE driver = driver_id AND service_date - day BETWEEN 1 AND 30)
        AS perc_pressed_play_driver
FROM (SELECT driver AS driver_id, day AS service_date, count(*) AS duty_count FROM duties GROUP BY ALL)
