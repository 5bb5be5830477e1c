"""Auxiliary warehouse tables for reporting. No model reads them, and they are loaded only on request.

Column names and types match those used by the bus company's systems and reports.
"""

from __future__ import annotations

from stopwise.sources.core_tables import WEEKDAY_FIELDS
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


def _foreign_key(name: str, table: str, required: bool = False) -> Field:
    return Field(name, BIGINT, f"Id of a row of {table}.", required=required)


def _table_spec(
    name: str, description: str, *fields: Field, cluster_by: tuple[str, ...] = ()
) -> TableSpec:
    return TableSpec(
        name, description, (ID, *fields), layout=Layout(cluster_by=cluster_by)
    )


_NAME = Field("name", STRING, "Display name.")
_SEATS = Field("pax", BIGINT, "Number of seats.")
_PLATE = Field("plate_number", STRING, "Number plate.")
_POSITION = (
    Field("lat", DOUBLE, "Latitude in degrees."),
    Field("lng", DOUBLE, "Longitude in degrees."),
)
_MESSAGE = (
    Field("message", STRING, "The code's text."),
    Field("translation", STRING, "Its translation."),
)
_CREATED_MODIFIED = (created_at_field("created"), changed("modified"))
_UPDATED_CREATED = (changed("updated_at"), created_at_field("created_at"))
_CREATED_UPDATED = (created_at_field("created_at"), changed("updated_at"))

AUXILIARY_TABLES = (
    _table_spec(
        "traffic_control_incidents_codes",
        "Kinds of incident.",
        *_MESSAGE,
        Field("type", STRING, "Group of related codes."),
        *_CREATED_UPDATED,
        DELETED_AT,
    ),
    _table_spec(
        "traffic_control_errors",
        "Kinds of service failure.",
        *_MESSAGE,
        created_at_field("created"),
    ),
    _table_spec(
        "countries",
        "Countries.",
        Field("name", STRING, "Display name.", required=True),
        Field("is_available", BOOLEAN, "Whether buses run there.", required=True),
    ),
    _table_spec(
        "provinces",
        "Provinces.",
        _foreign_key("country_id", "countries", required=True),
        Field("code", STRING, "Official abbreviation."),
        _NAME,
        Field("base_latitude", DOUBLE, "Latitude of its centre."),
        Field("base_longitude", DOUBLE, "Longitude of its centre."),
        Field("timezone", STRING, "Its time zone."),
    ),
    _table_spec("promoters", "Clients that pay for routes.", _NAME, *_UPDATED_CREATED),
    _table_spec(
        "calendar",
        "Calendars of days off.",
        _NAME,
        _foreign_key("country_id", "countries", required=True),
    ),
    _table_spec(
        "calendar_days",
        "The days of each calendar.",
        _foreign_key("calendar_id", "calendar"),
        Field("day", DATE, "The day off."),
        *_UPDATED_CREATED,
    ),
    _table_spec(
        "companies",
        "Employers at a site.",
        _NAME,
        _foreign_key("site_id", "sites"),
        *_POSITION,
        *_UPDATED_CREATED,
        DELETED_AT,
    ),
    _table_spec(
        "employees",
        "Which rider works for which company.",
        _foreign_key("company_id", "companies", required=True),
        _foreign_key("user_id", "users", required=True),
        Field("status", BIGINT, "State of the membership."),
        Field("position", STRING, "Job title."),
        Field("number_worker", STRING, "Staff number."),
        *_CREATED_UPDATED,
        Field("date_canceled", DATETIME, "When the membership ended."),
        DELETED_AT,
    ),
    _table_spec(
        "users",
        "Riders. Holds personal data.",
        Field("first_name", STRING, "Given name."),
        Field("last_name", STRING, "Family name."),
        Field("address", STRING, "Home address."),
        Field("address_latitude", DOUBLE, "Latitude of the home."),
        Field("address_longitude", DOUBLE, "Longitude of the home."),
        Field("email", STRING, "Mail address."),
        Field("last_online", DATETIME, "Last use of the app."),
        Field("status", BIGINT, "State of the account."),
        *_CREATED_MODIFIED,
        DELETED_AT,
    ),
    _table_spec(
        "master_stops",
        "The master list of physical stops, shared by all routes.",
        _NAME,
        Field("lat_wgs84", DOUBLE, "Latitude in degrees."),
        Field("lng_wgs84", DOUBLE, "Longitude in degrees."),
        Field("lat_mct", DOUBLE, "Northing in the Mercator projection."),
        Field("lng_mct", DOUBLE, "Easting in the Mercator projection."),
        Field("status", STRING, "Whether the stop is in use."),
        created_at_field("date_creation"),
        changed("date_last_modification"),
        Field("address", STRING, "Street address."),
        _foreign_key("province_id", "provinces"),
        Field("door_to_door", BOOLEAN, "Whether the stop is at a rider's home."),
    ),
    _table_spec(
        "bus_type",
        "Classes of vehicle.",
        _NAME,
        _SEATS,
        Field("width", DOUBLE, "Width of the vehicle."),
        Field("height", DOUBLE, "Height of the vehicle."),
        Field("longitude", DOUBLE, "Length of the vehicle."),
        Field("weight", DOUBLE, "Weight of the vehicle."),
        *_CREATED_MODIFIED,
    ),
    _table_spec(
        "drivers",
        "Bus drivers. Holds personal data.",
        _foreign_key("provider_id", "providers"),
        _NAME,
        Field("first_name", STRING, "Given name."),
        Field("phone", STRING, "Telephone number."),
        Field("active", BOOLEAN, "Whether they can be assigned."),
        Field("driving_licence", STRING, "Licence held."),
        Field("date_validity_licence", DATETIME, "When the licence expires."),
        *_CREATED_MODIFIED,
    ),
    _table_spec(
        "period_rates",
        "The periods for which passes are sold.",
        _NAME,
        Field("natural_days", BIGINT, "Length in calendar days."),
        *_UPDATED_CREATED,
    ),
    _table_spec(
        "route_rates",
        "The rates offered on each route.",
        _foreign_key("route_id", "routes"),
        Field("type_rate", BIGINT, "Kind of rate."),
        _foreign_key("period_rate_id", "period_rates"),
        *_UPDATED_CREATED,
    ),
    _table_spec(
        "providers",
        "Bus operators.",
        Field("comercial_name", STRING, "Trading name."),
        Field("direction_provider", STRING, "Business address."),
        _foreign_key("country", "countries"),
        *_CREATED_MODIFIED,
    ),
    _table_spec(
        "route_track_points",
        "The planned path of each route.",
        _foreign_key("route_id", "routes", required=True),
        _foreign_key("track_id", "tracks"),
        _foreign_key("route_stop_id", "route_stops"),
        *_POSITION,
        Field("segment", BIGINT, "Leg of the path."),
        *_CREATED_MODIFIED,
        cluster_by=("route_id", "track_id"),
    ),
    _table_spec(
        "route_vehicles",
        "The vehicles planned for each route.",
        _foreign_key("route_id", "routes"),
        _foreign_key("bus_type_id", "bus_type"),
        _SEATS,
        Field("car_identifier", STRING, "Label shown to riders."),
        _PLATE,
        *_CREATED_MODIFIED,
    ),
    _table_spec(
        "sites_routes",
        "Which routes serve which sites.",
        _foreign_key("site_id", "sites", required=True),
        _foreign_key("route_id", "routes"),
        Field("primary", BOOLEAN, "Whether the site owns the route."),
        Field("publish", DATETIME, "When the route was shown to the site's riders."),
        Field("return", BOOLEAN, "Whether the route leads away from the site."),
        DELETED_AT,
    ),
    _table_spec(
        "tracks",
        "Timed variants of a route.",
        _foreign_key("route_id", "routes", required=True),
        _NAME,
        Field("time", SECONDS_OF_DAY, "Start, in seconds since midnight."),
        *_CREATED_UPDATED,
        DELETED_AT,
    ),
    _table_spec(
        "tracking",
        "GPS positions of running services.",
        _foreign_key("service_id", "services"),
        _foreign_key("driver_id", "drivers"),
        _foreign_key("vehicle_id", "vehicles"),
        *_POSITION,
        Field("timestamp", DATETIME, "When the position was taken."),
        created_at_field("created"),
        cluster_by=("service_id",),
    ),
    _table_spec(
        "vehicles",
        "The operators' buses.",
        _foreign_key("provider_id", "providers"),
        _PLATE,
        Field("date_plate", DATETIME, "First registration."),
        Field("number", STRING, "Fleet number."),
        Field("expiration_itv", DATETIME, "When the next roadworthiness test is due."),
        *_CREATED_MODIFIED,
    ),
    _table_spec(
        "reservations",
        "The passenger list as the booking system keeps it: tickets issued per service.",
        _foreign_key("service_id", "services"),
        _foreign_key("booking_id", "bookings"),
        _foreign_key("route_stop_id", "route_stops"),
        _foreign_key("route_stop_destination_id", "route_stops"),
    ),
    _table_spec(
        "route_plannings",
        "The schedules from which services are generated.",
        _foreign_key("route_id", "routes"),
        _foreign_key("track_id", "tracks"),
        _SEATS,
        Field("start_date", DATETIME, "First day of the schedule."),
        Field("end_date", DATETIME, "Last day of the schedule."),
        *WEEKDAY_FIELDS,
        *_UPDATED_CREATED,
    ),
    _table_spec(
        "recommendations_applied",
        "The recommendations that traffic control acted on.",
        _foreign_key("service_id", "services"),
        Field("applied_codes", STRING, "Codes of the recommendations."),
        created_at_field("created_at"),
        changed("modified_at"),
    ),
    _table_spec(
        "recommendations_config",
        "The recommendations that can be made, with their wordings.",
        Field("code", STRING, "Code of the recommendation."),
        Field("shap_value", STRING, "Feature whose contribution triggers it."),
        *(
            Field(
                f"translation_{language}",
                STRING,
                f"Wording for the language {language}.",
            )
            for language in ("en", "es", "cat", "pt", "pt_br")
        ),
    ),
)
