-- uses: score_services
WITH bins AS (
    SELECT
        if(min(score_global) = max(score_global), 0.5, 0) AS margin,
        min(score_global) - margin AS low,
        (max(score_global) + margin - low) / 20 AS width,
        median(score_global) AS median,
        CAST(unnest(range(1, 21)) AS INT) AS bin
    FROM score_services HAVING count(*) > 0
)
SELECT
    bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
    (SELECT count(*) FROM score_services WHERE least(floor((score_global - low) / width + 1e-9) + 1, 20) = bin)
        AS row_count,
    median
FROM bins
