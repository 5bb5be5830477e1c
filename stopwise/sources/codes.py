"""Constants for the status, type and mode codes used in the source tables."""

# service_assignation.status
ASSIGNMENT_ACCEPTED = 1

# services.status
SERVICE_NEVER_STARTED = -40
SERVICE_CLOSED_BY_CONTROL = -50
SERVICE_BROKEN_OFF = -60

# stop_type_id of route_stops and track_stops
ORIGIN = 1
PICKUP = 2
DESTINATION = 3

# ontime.mode
TRACK_MODE = "track"
ROUTE_MODE = "route"
