-- uses: passenger_list
WITH reserved AS (
    SELECT service_id, reservation_route_stop_id AS route_stop_id, count(*) AS passengers_expected
    FROM passenger_list GROUP BY ALL
),
boarded AS (
    SELECT
        service_id, boarding_route_stop_id AS route_stop_id, count(*) AS passengers_boarded,
        avg(CAST(boarding_distance_to_stop <= 100 AS INT)) AS num_boardings_in_place
    FROM passenger_list GROUP BY ALL
)
FROM reserved FULL JOIN boarded USING (service_id, route_stop_id) WHERE route_stop_id IS NOT NULL
