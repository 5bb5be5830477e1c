-- By spherical trigonometry: the reach and bearings from each edge's first corner give the way across and along it.
WITH centres AS (
    SELECT route_id, avg(lat) AS service_approx_lat, avg(lng) AS service_approx_lng
    FROM route_stops WHERE route_id IS NOT NULL GROUP BY route_id
),
edges AS (
    SELECT
        city,
        radians(unnest([south, south, north, north])) AS y0, radians(unnest([west, east, east, west])) AS x0,
        radians(unnest([south, north, north, south])) AS y1, radians(unnest([east, east, west, west])) AS x1
    FROM city_coordinates
),
measured AS (
    SELECT
        route_id, city, radians(service_approx_lat) AS y, radians(service_approx_lng) AS x,
        2 * asin(sqrt(sin((y - y0) / 2) ^ 2 + cos(y) * cos(y0) * sin((x - x0) / 2) ^ 2)) AS reach,
        2 * asin(sqrt(sin((y1 - y0) / 2) ^ 2 + cos(y1) * cos(y0) * sin((x1 - x0) / 2) ^ 2)) AS span,
        atan2(sin(x - x0) * cos(y), cos(y0) * sin(y) - sin(y0) * cos(y) * cos(x - x0))
            - atan2(sin(x1 - x0) * cos(y1), cos(y0) * sin(y1) - sin(y0) * cos(y1) * cos(x1 - x0)) AS turn,
        asin(sin(reach) * sin(turn)) AS across,
        atan2(sin(reach) * cos(turn), cos(reach)) AS along
    FROM centres JOIN edges ON abs(service_approx_lat) <= 90 AND abs(service_approx_lng) <= 180
),
nearest AS (
    SELECT
        route_id, city AS nearest_city,
        if(max(across) <= 0, 0, min(if(along BETWEEN 0 AND span, abs(across), reach))) * 6371008.8 AS distance_m
    FROM measured GROUP BY route_id, city
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY round(distance_m, 5), city) = 1
)
FROM centres LEFT JOIN nearest USING (route_id)
