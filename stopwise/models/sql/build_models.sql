-- uses: passenger_list, service_enriched, ontime_resolved, service_stops, features_service, features_route
-- uses: features_route_stop, features_operator, features_driver, features_future_service
SELECT 'passenger_list' AS model, count(*) AS row_count, count(DISTINCT service_id) AS entity_count FROM passenger_list
UNION ALL SELECT 'service_enriched', count(*), count(DISTINCT id) FROM service_enriched
UNION ALL SELECT 'ontime_resolved', count(*), count(DISTINCT service_id) FROM ontime_resolved
UNION ALL SELECT 'service_stops', count(*), count(DISTINCT service_id) FROM service_stops
UNION ALL SELECT 'features_service', count(*), count(DISTINCT service_id) FROM features_service
UNION ALL SELECT 'features_route', count(*), count(DISTINCT route_id) FROM features_route
UNION ALL SELECT 'features_route_stop', count(*), count(DISTINCT route_stop_id) FROM features_route_stop
UNION ALL SELECT 'features_operator', count(*), count(DISTINCT operator_id) FROM features_operator
UNION ALL SELECT 'features_driver', count(*), count(DISTINCT driver_id) FROM features_driver
UNION ALL SELECT 'features_future_service', count(*), count(DISTINCT service_id) FROM features_future_service
