-- uses: exploration_frame, frame_labels
WITH kept AS (
    FROM (SELECT DISTINCT place, label FROM frame_labels)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY TRY_CAST(label AS BIGINT) NULLS LAST, label) > 1
),
levels AS (
    SELECT *, CAST(row_number() OVER (ORDER BY place, TRY_CAST(label AS BIGINT) NULLS LAST, label) - 1 AS INT) AS slot
    FROM kept
),
vectors AS (
    SELECT assignation_id, list(slot ORDER BY slot) AS slots
    FROM frame_labels JOIN levels USING (place, label) GROUP BY assignation_id
)
SELECT
    assignation_id, service_id, (SELECT CAST(count(*) AS INT) FROM levels) AS vector_size,
    coalesce(slots, []) AS positions
FROM exploration_frame LEFT JOIN vectors USING (assignation_id)
