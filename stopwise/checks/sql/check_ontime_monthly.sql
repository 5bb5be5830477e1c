-- uses: valid_services, ontime_resolved
WITH counted AS (
    SELECT DISTINCT
        service_id, strftime(timestamp, '%Y-%m') AS year_month,
        (SELECT count(*) FROM ontime WHERE service_id = own.service_id) AS raw,
        (SELECT count(*) FROM ontime_resolved WHERE service_id = own.service_id) AS model
    FROM valid_services AS own WHERE timestamp <= '2023-12-31'
)
SELECT
    year_month, CAST(sum(raw) AS BIGINT) AS raw_count, CAST(sum(model) AS BIGINT) AS model_count,
    model_count - raw_count AS difference
FROM counted WHERE raw > 0 GROUP BY year_month
