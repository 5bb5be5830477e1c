-- uses: service_stops
-- Each stop row's vote in the shares: 1 or 0 where the row counts, null where it doesn't.
SELECT
    *,
    coalesce(is_stop_on_time, 0) AS surely_on_time,
    if(is_stop_reserved = 1, coalesce(is_stop_executed_from_ontime, 0), NULL) AS halted_if_reserved,
    if(is_stop_reserved = 1, coalesce(is_stop_executed_from_boardings, 0), NULL) AS in_place_if_reserved,
    if(is_pickup_stop = 1, is_stop_reserved, NULL) AS reserved_if_pickup,
    if(is_pickup_stop = 1, has_stop_boardings, NULL) AS boarded_if_pickup,
    if(is_pickup_stop = 1, coalesce(is_stop_executed_from_boardings, 0), NULL) AS in_place_if_pickup
FROM service_stops
