-- uses: changed_routes, changed_services, changed_sites, changed_bookings, changed_ticket_consumptions, changed_ontime
-- uses: changed_service_assignation, changed_traffic_control_incidents, changed_route_stops, changed_track_stops
-- uses: merged_route_config
SELECT 'routes' AS target_table, id, reason FROM changed_routes
UNION ALL SELECT 'services', id, reason FROM changed_services
UNION ALL SELECT 'sites', id, reason FROM changed_sites
UNION ALL SELECT 'bookings', id, reason FROM changed_bookings
UNION ALL SELECT 'ticket_consumptions', id, reason FROM changed_ticket_consumptions
UNION ALL SELECT 'ontime', id, reason FROM changed_ontime
UNION ALL SELECT 'service_assignation', id, reason FROM changed_service_assignation
UNION ALL SELECT 'traffic_control_incidents', id, reason FROM changed_traffic_control_incidents
UNION ALL SELECT 'route_stops', id, reason FROM changed_route_stops
UNION ALL SELECT 'track_stops', id, reason FROM changed_track_stops
UNION ALL SELECT 'route_config', id, NULL FROM merged_route_config
