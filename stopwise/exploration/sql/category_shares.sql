-- uses: exploration_frame, frame_labels
SELECT
    column_name,
    if(column_name = 'day_of_week', dayname(DATE '2022-12-31' + CAST(label AS INT)), label) AS category,
    count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM exploration_frame) AS percent
FROM frame_labels WHERE place < 7 GROUP BY column_name, label
