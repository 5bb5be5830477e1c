WITH newest AS (
    SELECT tracking.* FROM reporting_changes
    WHERE source_table = 'tracking' AND tracking.id IS NOT NULL
        AND datastream_metadata.source_timestamp <= epoch_ms(TIMESTAMP '2024-01-25')
    QUALIFY row_number() OVER (
        PARTITION BY tracking.id ORDER BY datastream_metadata.source_timestamp DESC, change_id DESC) = 1
), stops AS (
    SELECT services.id AS service_id, stop.id AS stop_id, 'track' AS mode, lat AS stop_lat, lng AS stop_lng
    FROM services JOIN track_stops AS stop USING (track_id)
    UNION ALL
    SELECT services.id, stop.id, 'route', lat, lng
    FROM services JOIN route_stops AS stop USING (route_id) WHERE track_id IS NULL
), measured AS (
    SELECT *, 2 * 6371008.8 * asin(least(1, sqrt(sin(radians(lat - stop_lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(lng - stop_lng) / 2) ^ 2))) AS metres
    FROM newest JOIN stops USING (service_id)
    WHERE timestamp IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180 AND abs(stop_lat) <= 90 AND abs(stop_lng) <= 180
), runs AS (
    -- The points of one visit have the same number of distant points before them.
    SELECT *, CASE WHEN metres <= 80 THEN
        count(*) FILTER (metres > 80) OVER (PARTITION BY service_id, stop_id ORDER BY timestamp, id) END AS visit
    FROM measured
)
SELECT
    service_id, stop_id, mode,
    CASE WHEN min(metres) <= 80 THEN 'found' WHEN min(metres) <= 160 THEN 'no_gps_80m' ELSE 'no_gps_160m' END AS status,
    min(metres) AS nearest_m, count(DISTINCT visit) AS visits,
    min(timestamp) FILTER (is_first) AS arrivaltime, max(timestamp) FILTER (is_first) AS departuretime
FROM (SELECT *, visit = min(visit) OVER (PARTITION BY service_id, stop_id) AS is_first FROM runs)
GROUP BY service_id, stop_id, mode
