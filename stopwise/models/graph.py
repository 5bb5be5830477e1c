"""Dependency graph of the data models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal
from stopwise.models import (
    assignments,
    entity_features,
    history,
    incidents,
    passengers,
    places,
    service_features,
    services,
    stop_events,
)
from stopwise.models.history import HISTORY_FEATURES
from stopwise.models.service_features import (
    CALENDAR_FEATURES,
    CONDUCT_FLAGS,
    STOP_FEATURES,
)
from stopwise.operators.joins import skew_lookup_join
from stopwise.parameters import DEFAULT_PARAMETERS, ModelParameters
from stopwise.runtime.scratch import materialize
from stopwise.sources.warehouse import Sources

SERVICE_KEY = ("service_id", "assignation_id")
_SERVICE_ID_COLUMNS = (
    *SERVICE_KEY,
    "country_id",
    "timestamp",
    "route_id",
    "driver_id",
    "operator_id",
)
FUTURE_FEATURE_COLUMNS = (*_SERVICE_ID_COLUMNS, *CALENDAR_FEATURES, *HISTORY_FEATURES)
SERVICE_FEATURE_COLUMNS = (
    *_SERVICE_ID_COLUMNS,
    "is_no_holiday",
    *CONDUCT_FLAGS,
    *STOP_FEATURES,
    *CALENDAR_FEATURES,
    *HISTORY_FEATURES,
)
_DUTY_COLUMNS = (
    *services.VALID_SERVICE_COLUMNS,
    *("pax", "assignment_rows", "first_assignation_id", incidents.INCIDENT_CODE_COLUMN),
    *CONDUCT_FLAGS,
)


class Models:
    """Lazily built models for a set of sources and parameters. Accessing a model computes only its dependencies.

    Three narrow, widely reused intermediate results are materialized once to the shared directory: ``duties``,
    ``passenger_counts`` and ``stop_tallies``. Everything else remains a lazy query plan.
    """

    def __init__(
        self, sources: Sources, parameters: ModelParameters = DEFAULT_PARAMETERS
    ):
        self.sources = sources
        self.parameters = parameters

    @cached_property
    def services_with_country(self) -> DataFrame:
        """All services with a matching route and site, including the site's country."""
        return services.with_country(
            self.sources["services"], self.sources["routes"], self.sources["sites"]
        )

    @cached_property
    def past_services(self) -> DataFrame:
        """In-scope services that have already run, before incident exclusions."""
        return services.filter_in_scope(
            self.services_with_country, self.parameters.past_statuses, self.parameters
        )

    @cached_property
    def incident_lists(self) -> DataFrame:
        """Codes and messages of non-deleted incidents, aggregated per service."""
        return incidents.incident_lists(self.sources["traffic_control_incidents"])

    @cached_property
    def analysed_services(self) -> DataFrame:
        """Past services not excluded by an incident, one row per service."""
        return services.drop_excluded_services(
            self.past_services, self.incident_lists, self.parameters
        )

    @cached_property
    def assignments(self) -> DataFrame:
        """Assignments selected according to the model parameters."""
        return assignments.select_assignments(
            self.sources["service_assignation"], self.parameters
        )

    @cached_property
    def valid_services(self) -> DataFrame:
        """Analysed services with all columns, one row per assignment."""
        return services.with_assignments(self.analysed_services, self.assignments)

    @cached_property
    def conduct(self) -> DataFrame:
        """Valid services with their conduct flags."""
        return service_features.with_conduct_flags(self.valid_services, self.parameters)

    @cached_property
    def duties(self) -> DataFrame:
        """Keys and flags of the valid services, without the large text columns."""
        counted_df = services.with_assignment_count(
            self.analysed_services, self.assignments
        )
        assigned_df = services.with_assignments(counted_df, self.assignments)
        duties_df = service_features.with_conduct_flags(
            assigned_df, self.parameters
        ).selectExpr(*_DUTY_COLUMNS)
        return materialize(duties_df, "duties")

    @cached_property
    def weighted_services(self) -> DataFrame:
        """One row per analysed service, with its row count in ``duties`` as a weight."""
        return services.deduplicate_services(self.duties)

    @cached_property
    def route_places(self) -> DataFrame:
        """Each route's centroid and nearest city."""
        return places.route_places(
            self.sources["route_stops"], self.sources["city_boxes"]
        )

    @cached_property
    def listed_services(self) -> DataFrame:
        """Past services eligible for the passenger list, a superset of the analysed services."""
        incidents_df = self.sources["traffic_control_incidents"]
        return passengers.listed_services(
            self.past_services, incidents_df, self.parameters
        )

    @cached_property
    def passenger_list(self) -> DataFrame:
        """Reservations for ``listed_services``, with sequential IDs."""
        return passengers.with_reservation_ids(
            passengers.reservations(*self._passenger_inputs(self.listed_services))
        )

    @cached_property
    def passenger_counts(self) -> DataFrame:
        """Reservation and boarding counts per analysed service and stop."""
        return materialize(
            self.passenger_counts_of(self.weighted_services), "passenger-counts"
        )

    @cached_property
    def service_enriched(self) -> DataFrame:
        """Valid services enriched with country, incidents, passenger counts, nearest city and holiday."""
        return services.enrich_services(
            places.with_place_and_holiday(
                self.valid_services, self.route_places, self.sources["holidays"]
            ),
            passengers.count_expected_per_service(self.passenger_counts),
            passengers.count_boarded_per_service(self.sources["ticket_consumptions"]),
        )

    @cached_property
    def stop_directory(self) -> DataFrame:
        """Lookup table for resolving stop IDs."""
        return stop_events.stop_directory(
            self.sources["route_stops"], self.sources["track_stops"]
        )

    @cached_property
    def resolved_events(self) -> DataFrame:
        """One row per stop event of the analysed services, with its route stop and scheduled times."""
        return stop_events.resolve_stop_events(
            self.sources["ontime"], self.weighted_services, self.stop_directory
        )

    @cached_property
    def ontime_resolved(self) -> DataFrame:
        """Resolved stop events, repeated per assignment and sorted in timetable order."""
        return stop_events.expand_and_sort_events(self.resolved_events)

    @cached_property
    def endpoints(self) -> DataFrame:
        """Each service's start and end times."""
        return stop_events.endpoints(self.resolved_events)

    @cached_property
    def stop_facts(self) -> DataFrame:
        """One row per resolved stop event, with punctuality and passenger metrics."""
        return stop_events.stop_facts(
            self.resolved_events, self.passenger_counts, self.parameters
        )

    @cached_property
    def service_stops(self) -> DataFrame:
        """Stop facts expanded per assignment, with the assigned driver."""
        return stop_events.expand_per_assignment(self.stop_facts, self.duties)

    @cached_property
    def stop_tallies(self) -> DataFrame:
        """Stop facts aggregated per service and day."""
        return materialize(
            service_features.stop_tallies(self.stop_facts), "stop-tallies"
        )

    @cached_property
    def stop_features(self) -> DataFrame:
        """Stop performance features per service."""
        return service_features.stop_features(self.stop_tallies)

    @cached_property
    def features_service(self) -> DataFrame:
        """All features of the valid services."""
        return self.service_features(SERVICE_FEATURE_COLUMNS)

    @cached_property
    def features_route(self) -> DataFrame:
        """Features per route."""
        expected_counts_df = passengers.count_expected_per_service(
            self.passenger_counts
        )
        return entity_features.build_route_features(
            self.stop_tallies, self.endpoints, expected_counts_df, self.parameters
        )

    @cached_property
    def features_route_stop(self) -> DataFrame:
        """Features per route stop."""
        return entity_features.build_route_stop_features(self.stop_facts)

    @cached_property
    def features_operator(self) -> DataFrame:
        """Features per operator."""
        return entity_features.build_operator_features(
            self.duties, self.parameters
        ).drop("continuity_country_id")

    @cached_property
    def features_driver(self) -> DataFrame:
        """Features per driver."""
        return entity_features.build_driver_features(self.duties, self.stop_features)

    @cached_property
    def features_future_service(self) -> DataFrame:
        """Features available before departure for each upcoming service with an assigned driver."""
        now = self.parameters.now
        scheduled_df = services.filter_in_scope(
            self.services_with_country, self.parameters.future_statuses, self.parameters
        )
        upcoming_df = services.filter_by_period(scheduled_df, since=now).filter(
            f"timestamp > {literal(now)}"
        )
        assigned_df = upcoming_df.join(
            self.assignments.filter("assigned_driver IS NOT NULL"), "service_id"
        )
        return self._features(assigned_df, FUTURE_FEATURE_COLUMNS)

    def passenger_counts_of(self, services_df: DataFrame) -> DataFrame:
        """Count reservations and boardings per stop for a subset of ``listed_services``."""
        return passengers.count_passengers_per_stop(
            *self._passenger_inputs(services_df), self.parameters
        )

    def service_features(self, columns: Iterable[str]) -> DataFrame:
        """Build only the ``features_service`` columns named in ``columns``, skipping unnecessary joins."""
        requested_columns = set(columns)
        return self._features(
            self.duties,
            [name for name in SERVICE_FEATURE_COLUMNS if name in requested_columns],
        )

    def _passenger_inputs(
        self, services_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        if passengers.has_global_exclusion(
            self.sources["traffic_control_incidents"], self.parameters
        ):
            services_df = services_df.filter("false")
        return (
            services_df,
            self.sources["bookings"],
            self.sources["ticket_consumptions"],
        )

    def _features(self, duties_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        def is_any_requested(feature_group: Iterable[str]) -> bool:
            return not set(columns).isdisjoint(feature_group)

        features_df = base_df = service_features.with_crew_and_calendar(duties_df)
        if is_any_requested(STOP_FEATURES):
            features_df = skew_lookup_join(
                features_df, self.stop_features, "service_id", "left"
            )
        if is_any_requested(["is_no_holiday"]):
            features_df = places.with_place_and_holiday(
                features_df, self.route_places, self.sources["holidays"]
            )
            features_df = features_df.selectExpr(
                "*", "int(holiday_description IS NULL) AS is_no_holiday"
            )
        if is_any_requested(history.DRIVER_SERVICE_FEATURES) or is_any_requested(
            history.DRIVER_STOP_FEATURES
        ):
            stop_aggregates_df = (
                self.stop_tallies
                if is_any_requested(history.DRIVER_STOP_FEATURES)
                else None
            )
            driver_history_df = history.build_driver_history(
                base_df, self.duties, stop_aggregates_df, self.parameters.look_back_days
            )
            features_df = history.join_history_features(
                features_df, driver_history_df, "driver_id"
            )
        if is_any_requested(history.ROUTE_FEATURES):
            features_df = history.join_history_features(
                features_df,
                history.build_route_history(base_df, self.stop_tallies),
                "route_id",
            )
        return features_df.selectExpr(*columns)
