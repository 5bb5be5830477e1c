-- uses: exploration_frame
WITH numbers AS (
    SELECT column_name, value FROM exploration_frame
    UNPIVOT (value FOR column_name IN (perc_pressed_play_driver, num_past_services_driver))
),
bins AS (
    SELECT
        column_name,
        if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS low,
        (max(value) + margin - low) / 20 AS width,
        median(value) AS median,
        CAST(unnest(range(1, 21)) AS INT) AS bin
    FROM numbers GROUP BY column_name
)
SELECT
    column_name, bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
    (
        SELECT count(*) FROM numbers
        WHERE column_name = bins.column_name AND least(floor((value - low) / width + 1e-9) + 1, 20) = bin
    ) AS row_count,
    median
FROM bins
