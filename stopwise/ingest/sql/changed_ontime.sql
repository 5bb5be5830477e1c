-- uses: upstream_rows
WITH changed AS (SELECT ontime.* FROM upstream_rows WHERE source_table = 'ontime' AND is_changed),
clock AS (
    SELECT CAST(range AS INT) AS seconds, strftime(TIMESTAMP '2000-01-01' + to_seconds(range), '%H:%M:%S') AS text
    FROM range(86400)
)
SELECT
    changed.* REPLACE (
        make_timestamp(epoch_us(arrivaltime)) AS arrivaltime,
        make_timestamp(epoch_us(departuretime)) AS departuretime,
        ltrim(bypassed, '0') IS NOT DISTINCT FROM '1' AS bypassed,
        arrival.seconds AS stop_arrival_hour,
        departure.seconds AS stop_departure_hour
    ),
    if(
        NOT regexp_full_match(bypassed, '[0-9]+')
            OR stop_arrival_hour IS DISTINCT FROM arrival.text
            OR stop_departure_hour IS DISTINCT FROM departure.text,
        'bad_value', NULL
    ) AS reason
FROM changed
LEFT JOIN clock AS arrival ON arrival.text = stop_arrival_hour
LEFT JOIN clock AS departure ON departure.text = stop_departure_hour
