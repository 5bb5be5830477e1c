-- uses: service_enriched
SELECT
    strftime(timestamp, '%Y-%m') AS year_month, count(DISTINCT id) AS raw_count, count(*) AS model_count,
    model_count - raw_count AS difference
FROM service_enriched WHERE timestamp <= '2023-11-30' GROUP BY year_month
