-- uses: located_services
SELECT
    strftime(timestamp, '%Y-%m') AS year_month,
    count(*) - count(COLUMNS('^stop_.*_hour$')) AS 'count_null_\0',
    count(*) - count(COLUMNS('^(arrival|departure)time$')) AS 'count_null_\0',
    count(*) AS total
FROM ontime JOIN located_services AS own ON own.id = service_id
WHERE own.status IN (40, -50) AND country_id = 73 AND timestamp BETWEEN '2023-01-01' AND '2023-11-30'
GROUP BY year_month
