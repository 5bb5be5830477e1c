"""Specs for the warehouse tables read by the models or populated by the standard load, plus the two seed tables.

Column names and types match those used by the bus company's systems and reports.
"""

from __future__ import annotations

from stopwise.sources.specs import (
    BIGINT,
    BOOLEAN,
    DATE,
    DATETIME,
    DELETED_AT,
    DOUBLE,
    ID,
    SECONDS_OF_DAY,
    STRING,
    Field,
    Layout,
    TableSpec,
    changed,
    created_at_field,
)

SERVICE_DATE = "service_date"

WEEKDAY_COLUMNS = {
    "mon": "monday",
    "tue": "tuesday",
    "wed": "wednesday",
    "thu": "thursday",
    "fri": "friday",
    "sat": "saturday",
    "sun": "sunday",
}
WEEKDAY_FIELDS = tuple(
    Field(name, BOOLEAN, f"Runs on {day.title()}s.")
    for name, day in WEEKDAY_COLUMNS.items()
)

ROUTES = TableSpec(
    "routes",
    "Bus lines.",
    (
        ID,
        Field("province_id", BIGINT, "Province that the line serves."),
        Field("primary_site", BIGINT, "Client site that owns the line."),
        Field(
            "route_code", STRING, "Code with which riders find the line; not unique."
        ),
        Field("title", STRING, "Name shown to riders."),
        Field("pax", BIGINT, "Seats offered."),
        Field("time", BIGINT, "Planned duration in seconds."),
        Field("distance", BIGINT, "Length in metres."),
        Field("status", BIGINT, "Publication state."),
        Field(
            "circular", BOOLEAN, "Whether the line ends where it starts.", default=False
        ),
        Field(
            "on_demand",
            BOOLEAN,
            "Whether the line runs only when booked.",
            default=False,
        ),
        created_at_field("created"),
        changed("modified"),
    ),
)

SERVICES = TableSpec(
    "services",
    "Single runs of a route.",
    (
        ID,
        Field("route_id", BIGINT, "Route that is run.", required=True),
        Field("track_id", BIGINT, "Timed variant of the route, if one is used."),
        Field("plan_id", BIGINT, "Planning that produced the service."),
        Field("vehicle", BIGINT, "Vehicle of the accepted assignment."),
        Field("provider", BIGINT, "Operator of the accepted assignment."),
        Field("timestamp", DATETIME, "Service day, mostly at midnight."),
        Field("arrival_address", STRING, "Where the run ends."),
        Field("arrival_timestamp", DATETIME, "Planned end."),
        Field("departure_address", STRING, "Where the run starts."),
        Field("departure_timestamp", DATETIME, "Planned start."),
        Field("pax", BIGINT, "Seats offered."),
        Field(
            "reported_departure_timestamp",
            DATETIME,
            "When play was pressed in the on-board app.",
        ),
        Field(
            "reported_arrival_timestamp",
            DATETIME,
            "When the run was closed in the on-board app.",
        ),
        Field(
            "status",
            BIGINT,
            "10 planned, 20 confirmed, 30 under way, 40 done, -10 cancelled, -40 never started, "
            "-50 closed by traffic control, -60 broken off.",
        ),
        Field(
            "status_info", STRING, "JSON object with what the on-board app recorded."
        ),
        Field("error_type", BIGINT, "Kind of failure, if the run failed."),
        Field("error_description", STRING, "Free text about the failure."),
        Field("return", BOOLEAN, "Whether this is the way home."),
        Field("tracking_quality", BIGINT, "Quality of the GPS trace, from 0 to 2."),
        Field("tracking_lost", BOOLEAN, "Whether the GPS trace broke off."),
        created_at_field("created"),
        changed("modified"),
        Field(
            "with_incidents",
            BOOLEAN,
            "Whether traffic control noted an incident.",
            default=False,
        ),
        Field("incident_code_id", BIGINT, "Main incident code."),
    ),
    layout=Layout(day_partition=(SERVICE_DATE, "timestamp")),
)

SITES = TableSpec(
    "sites",
    "Client locations.",
    (
        ID,
        Field("name", STRING, "Name of the location.", required=True),
        Field("country_id", BIGINT, "Country in which it lies."),
        Field("country_name", STRING, "That country's name."),
        Field("promoter_id", BIGINT, "Client that pays for its routes."),
        Field(
            "shape",
            STRING,
            "Outline, as a comma-separated list of latitudes and longitudes.",
        ),
        Field("site_status", BIGINT, "0 demo, 1 active, 2 inactive."),
        Field(
            "site_crosselling",
            BOOLEAN,
            "Whether rates are shared among its circular routes.",
        ),
        Field("site_type", BIGINT, "Kind of location."),
        changed("updated_at"),
        created_at_field("created_at"),
        DELETED_AT,
    ),
)

ROUTE_STOPS = TableSpec(
    "route_stops",
    "The stops of each route.",
    (
        ID,
        Field("ag_stop", STRING, "Number in the master list of stops, as text."),
        Field("route_id", BIGINT, "Route that halts here."),
        Field(
            "stop_type_id",
            BIGINT,
            "1 origin, 2 pick-up, 3 destination, 4 to 7 return leg, 100 depot.",
        ),
        Field("province_id", BIGINT, "Province in which the stop lies."),
        Field("requested_address", STRING, "Address that the client asked for."),
        Field("known_title", STRING, "Name by which locals know the place."),
        Field("title", STRING, "Name shown to riders."),
        Field("description", STRING, "How to find the stop."),
        Field("notes", STRING, "Planners' remarks."),
        Field("start_timestamp", DATETIME, "Planned arrival, dated when last edited."),
        Field("end_timestamp", DATETIME, "Planned departure, dated when last edited."),
        Field("lat", DOUBLE, "Latitude in degrees."),
        Field("lng", DOUBLE, "Longitude in degrees."),
        created_at_field("created"),
        changed("modified"),
    ),
)

TRACK_STOPS = TableSpec(
    "track_stops",
    "The stops of each track, a timed variant of a route.",
    (
        ID,
        Field("track_id", BIGINT, "Track that halts here.", required=True),
        Field("stop_id", BIGINT, "Route stop that this stands for."),
        Field("ag_stop", BIGINT, "Number in the master list of stops."),
        Field("stop_type_id", BIGINT, "Kind of stop, coded as for route stops."),
        Field("province_id", BIGINT, "Province in which the stop lies."),
        Field("name", STRING, "Name shown to riders."),
        Field("passenger_notice", STRING, "Message for waiting riders."),
        Field("lat", DOUBLE, "Latitude in degrees."),
        Field("lng", DOUBLE, "Longitude in degrees."),
        Field("time", SECONDS_OF_DAY, "Planned time, in seconds since midnight."),
        Field(
            "seconds_until_arrival",
            BIGINT,
            "Seconds from the track's start to the arrival here.",
        ),
        Field(
            "seconds_until_departure",
            BIGINT,
            "Seconds from the track's start to the departure from here.",
        ),
    ),
)

SERVICE_ASSIGNATION = TableSpec(
    "service_assignation",
    "Operator, vehicle and driver offered for a service.",
    (
        ID,
        Field("provider", BIGINT, "Operator that was asked."),
        Field("vehicle", BIGINT, "Vehicle named for the run."),
        Field("driver", BIGINT, "Bus driver named for the run."),
        Field("service_id", BIGINT, "Service to be run."),
        Field("status", BIGINT, "0 pending, 1 accepted, 2 refused."),
        created_at_field("created"),
        changed("modified"),
    ),
)

INCIDENTS = TableSpec(
    "traffic_control_incidents",
    "Incidents that traffic control noted on a service.",
    (
        ID,
        Field("service_id", BIGINT, "Service concerned."),
        Field("traffic_control_incident_code", BIGINT, "Kind of incident."),
        Field("message", STRING, "The code's text."),
        created_at_field("created_at"),
        changed("updated_at"),
        DELETED_AT,
    ),
)

ONTIME = TableSpec(
    "ontime",
    "Stop events: a service passing one of its stops.",
    (
        ID,
        Field("service_id", BIGINT, "Service that passed."),
        Field(
            "mode",
            STRING,
            "'track' if stop_id names a track stop; otherwise it names a route stop.",
        ),
        Field("stop_id", BIGINT, "Stop that was passed."),
        Field("arrivaltime", DATETIME, "Actual arrival."),
        Field("departuretime", DATETIME, "Actual departure."),
        Field("status", STRING, "How well the GPS trace matched the stop."),
        Field("bypassed", BOOLEAN, "Whether the bus went by without halting."),
        Field("arrivallat", STRING, "Latitude on arrival, as sent."),
        Field("arrivallng", STRING, "Longitude on arrival, as sent."),
        Field("arrivaldistance", STRING, "Metres from the stop on arrival, as sent."),
        Field("departurelat", STRING, "Latitude on departure, as sent."),
        Field("departurelng", STRING, "Longitude on departure, as sent."),
        Field(
            "departuredistance", STRING, "Metres from the stop on departure, as sent."
        ),
        Field(
            "stop_arrival_hour",
            SECONDS_OF_DAY,
            "Planned arrival, in seconds since midnight.",
        ),
        Field(
            "stop_departure_hour",
            SECONDS_OF_DAY,
            "Planned departure, in seconds since midnight.",
        ),
        Field("stop_address", STRING, "The stop's address at the time."),
        Field("stop_title", STRING, "The stop's name at the time."),
        created_at_field("created_at"),
        changed("updated_at"),
    ),
    layout=Layout(cluster_by=("service_id",)),
)

BOOKINGS = TableSpec(
    "bookings",
    "A rider's pass for all services of a route in a period.",
    (
        ID,
        Field("user_id", BIGINT, "Rider who holds the pass."),
        Field("route_id", BIGINT, "Route on which it is valid."),
        Field("route_rate", BIGINT, "Rate at which it was sold."),
        Field("route_stop_id", BIGINT, "Stop at which the rider means to board."),
        Field(
            "route_stop_destination_id",
            BIGINT,
            "Stop at which the rider means to get off.",
        ),
        Field("start_timestamp", DATETIME, "First moment of validity."),
        Field("end_timestamp", DATETIME, "Last moment of validity."),
        Field("financiation", BOOLEAN, "Whether financing was offered."),
        Field("accept_financiation", BOOLEAN, "Whether the rider took the financing."),
        Field("status", BIGINT, "10 active, 20 expired, -10 cancelled."),
        Field("price", BIGINT, "Price paid."),
        Field("credits", DOUBLE, "Credits spent."),
        created_at_field("created_at"),
        changed("modified_at"),
    ),
)

TICKET_CONSUMPTIONS = TableSpec(
    "ticket_consumptions",
    "Ticket scans on board.",
    (
        ID,
        Field("booking_id", BIGINT, "Booking behind the ticket, if one was found."),
        Field("service_id", BIGINT, "Service that was boarded."),
        Field("timestamp", DATETIME, "When the ticket was scanned."),
        Field("error", BOOLEAN, "Whether the reader refused the ticket."),
        Field("message", STRING, "What the reader said."),
        Field("lat", DOUBLE, "Latitude of the scan in degrees."),
        Field("lng", DOUBLE, "Longitude of the scan in degrees."),
        Field("route_stop_id", BIGINT, "Stop to which the scan was matched."),
        Field("distance_route_stop", DOUBLE, "Metres between the scan and that stop."),
        created_at_field("created"),
    ),
)

ROUTE_CONFIG = TableSpec(
    "route_config",
    "The period, calendar and weekdays in which a route runs.",
    (
        ID,
        Field("route_id", BIGINT, "Route that is configured."),
        Field("calendar_id", BIGINT, "Calendar of days off."),
        Field("vinculation_route", STRING, "Route that makes the opposite trip."),
        Field("date_init", DATETIME, "Start of operation."),
        Field("date_finish", DATETIME, "End of operation."),
        *WEEKDAY_FIELDS,
        changed("updated_at"),
        created_at_field("created_at"),
    ),
)

CITY_BOXES = TableSpec(
    "city_boxes",
    "The bounds of each known city.",
    (
        Field("city", STRING, "Name of the city.", required=True),
        Field("west", DOUBLE, "Western longitude in degrees.", required=True),
        Field("east", DOUBLE, "Eastern longitude in degrees.", required=True),
        Field("north", DOUBLE, "Northern latitude in degrees.", required=True),
        Field("south", DOUBLE, "Southern latitude in degrees.", required=True),
    ),
    key=("city",),
)

HOLIDAYS = TableSpec(
    "holidays",
    "Public holidays by city.",
    (
        Field("city", STRING, "City that keeps the holiday.", required=True),
        Field("date", DATE, "Day of the holiday."),
        Field("description", STRING, "Name of the holiday."),
    ),
    key=("city", "date"),
)

SOURCE_TABLES = (
    ROUTES,
    SERVICES,
    SITES,
    ROUTE_STOPS,
    TRACK_STOPS,
    SERVICE_ASSIGNATION,
    INCIDENTS,
    ONTIME,
    BOOKINGS,
    TICKET_CONSUMPTIONS,
)
SEED_TABLES = (CITY_BOXES, HOLIDAYS)
