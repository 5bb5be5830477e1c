-- uses: upstream_rows
SELECT
    * EXCLUDE (route_stop_id, stop_id, time),
    route_stop_id AS stop_id,
    changed.stop_id AS ag_stop,
    CAST(date_sub('second', date_trunc('day', time), time) AS INT) AS time,
    if(track_id IS NULL, 'null_track', NULL) AS reason
FROM (SELECT track_stops.* FROM upstream_rows WHERE source_table = 'track_stops' AND is_changed) AS changed
