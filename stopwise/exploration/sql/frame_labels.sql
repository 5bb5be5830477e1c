-- uses: exploration_frame
WITH labelled AS (
    SELECT
        assignation_id, to_json(service) AS content,
        unnest(range(11)) AS place,
        unnest([
            'season_of_year', 'month_of_year', 'day_of_week', 'hour_of_day', 'driver_id', 'operator_id', 'route_id',
            'did_service_end_on_time', 'did_service_start_on_time', 'has_reserved_stops_executed', 'is_play_pressed'
        ]) AS column_name
    FROM exploration_frame AS service
)
SELECT assignation_id, place, column_name, content ->> column_name AS label FROM labelled
