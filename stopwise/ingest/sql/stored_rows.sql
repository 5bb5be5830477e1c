SELECT 'routes' AS table_name, id, to_json(stored) AS content FROM routes AS stored
UNION ALL SELECT 'services', id, to_json(stored) FROM services AS stored
UNION ALL SELECT 'sites', id, to_json(stored) FROM sites AS stored
UNION ALL SELECT 'bookings', id, to_json(stored) FROM bookings AS stored
UNION ALL SELECT 'ticket_consumptions', id, to_json(stored) FROM ticket_consumptions AS stored
UNION ALL SELECT 'ontime', id, to_json(stored) FROM ontime AS stored
UNION ALL SELECT 'service_assignation', id, to_json(stored) FROM service_assignation AS stored
UNION ALL SELECT 'traffic_control_incidents', id, to_json(stored) FROM traffic_control_incidents AS stored
UNION ALL SELECT 'route_stops', id, to_json(stored) FROM route_stops AS stored
UNION ALL SELECT 'track_stops', id, to_json(stored) FROM track_stops AS stored
