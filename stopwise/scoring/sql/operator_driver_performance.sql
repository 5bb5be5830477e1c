-- uses: score_operators, score_drivers
SELECT
    operator_id, own.country_id, own.score_global,
    count(driver_id) AS driver_count, avg(crew.score_global) AS average_drivers_performance_per_operator
FROM score_operators AS own LEFT JOIN score_drivers AS crew USING (operator_id)
GROUP BY ALL
