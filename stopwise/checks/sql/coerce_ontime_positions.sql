WITH parsed AS (
    SELECT
        *,
        [arrivallat, arrivallng, arrivaldistance, departurelat, departurelng, departuredistance] AS texts,
        [
            if(
                regexp_full_match(text, ' *[-+]?\d*\.?\d*([eE][-+]?\d+)? *') AND isfinite(TRY_CAST(text AS DOUBLE)),
                TRY_CAST(text AS DOUBLE), NULL
            )
            FOR text IN texts
        ] AS numbers
    FROM ontime
)
SELECT
    * EXCLUDE (texts, numbers) REPLACE (
        numbers[1] AS arrivallat, numbers[2] AS arrivallng, numbers[3] AS arrivaldistance,
        numbers[4] AS departurelat, numbers[5] AS departurelng, numbers[6] AS departuredistance
    ),
    CAST(list_count(texts) - list_count(numbers) AS INT) AS bad_values
FROM parsed
