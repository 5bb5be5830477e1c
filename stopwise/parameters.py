"""Business parameters for loads and models. Jobs never read the system clock: the current time is also a parameter."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import UTC, datetime, timedelta
from typing import Any, Literal

from stopwise.errors import ConfigurationError


@dataclass(frozen=True)
class IncidentCodes:
    """Traffic control incident codes tracked by the models."""

    driver_bad_behavior: int = 2
    bus_broke_down: int = 3
    no_play_unresponsive: int = 4
    delayed_15: int = 5
    vehicle_in_bad_condition: int = 6
    service_not_performed: int = 7
    excluding: int = 11


@dataclass(frozen=True)
class ModelParameters:
    """Filters that select the services to analyse, and thresholds used to evaluate them.

    Attributes:
        now: The current wall-clock time. Services after it are future services.
        start: Services before this time are ignored.
        countries: Only routes whose primary site is in one of these countries are included.
        past_statuses: Statuses of services that have run.
        future_statuses: Statuses of services that have not run yet.
        incidents: The tracked incident codes. A service with the ``excluding`` code is not analysed.
        incident_match: With ``substring``, code 11 also matches 110 and 111; with ``exact`` it doesn't.
        assignments: ``all`` gives a service one row per assignment. ``latest`` and ``accepted`` count it once.
        stray_exclusion_voids_list: Whether an excluding incident with no service id empties the passenger list,
            since it could apply to any service.
        delay_limits: Delay threshold in minutes at which a stop counts as late, by country.
        max_boarding_distance: Maximum distance in metres for a boarding to count as made at the stop.
        look_back_days: Length of the lookback window for a driver's recent history.
        play_lead_minutes: The range of minutes before departure in which a driver should start the app.
        late_reassignment_minutes: The range of minutes before departure in which a reassignment counts as late.
        continuity_months: Length of the lookback window for driver continuity.
        max_drivers_per_route: Maximum number of distinct drivers for a route to count as continuously staffed.
        continuity_by_country: Whether continuity is joined on operator and country, or on operator alone.
    """

    now: datetime = datetime(2024, 1, 15)
    start: datetime = datetime(2023, 5, 15)
    countries: tuple[int, ...] = (73,)
    past_statuses: tuple[int, ...] = (40, -50)
    future_statuses: tuple[int, ...] = (10, 20)
    incidents: IncidentCodes = IncidentCodes()
    incident_match: Literal["substring", "exact"] = "substring"
    assignments: Literal["all", "latest", "accepted"] = "all"
    stray_exclusion_voids_list: bool = True
    delay_limits: Mapping[int, int] = field(
        default_factory=lambda: {73: 5, 41: 10, 112: 15}
    )
    max_boarding_distance: float = 100.0
    look_back_days: int = 30
    play_lead_minutes: tuple[int, int] = (10, 60)
    late_reassignment_minutes: tuple[int, int] = (5, 60)
    continuity_months: int = 2
    max_drivers_per_route: int = 2
    continuity_by_country: bool = False

    def __post_init__(self) -> None:
        if self.incident_match not in ("substring", "exact"):
            raise ConfigurationError(
                f"incident_match must be substring or exact, not {self.incident_match!r}"
            )
        if self.assignments not in ("all", "latest", "accepted"):
            raise ConfigurationError(
                f"assignments must be all, latest or accepted, not {self.assignments!r}"
            )
        if self.look_back_days < 1:
            raise ConfigurationError("look_back_days must be at least 1")

    @classmethod
    def from_json(cls, settings: Mapping[str, Any]) -> ModelParameters:
        """Parse parameters from a JSON object with ISO 8601 timestamps. Omitted parameters keep their defaults."""
        if unknown := sorted(
            settings.keys() - {parameter.name for parameter in fields(cls)}
        ):
            raise ConfigurationError(
                f"there are no parameters named {', '.join(unknown)}"
            )
        parsers = {
            "now": datetime.fromisoformat,
            "start": datetime.fromisoformat,
            "incidents": lambda codes: IncidentCodes(**codes),
            "delay_limits": lambda limits: {
                int(country): minutes for country, minutes in limits.items()
            },
        }
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        return cls(
            **kwargs
            | {
                name: parse(settings[name])
                for name, parse in parsers.items()
                if name in settings
            }
        )


@dataclass(frozen=True)
class LoadWindow:
    """The time range of an incremental load, from ``watermark`` (exclusive) to ``snapshot`` (inclusive).

    Both are stored as naive UTC datetimes; naive inputs are assumed to be UTC.
    """

    watermark: datetime = datetime(2024, 1, 15)
    snapshot: datetime = datetime(2024, 1, 25)

    def __post_init__(self) -> None:
        for name in ("watermark", "snapshot"):
            timestamp = getattr(self, name)
            if timestamp.tzinfo is not None:
                object.__setattr__(
                    self, name, timestamp.astimezone(UTC).replace(tzinfo=None)
                )
        if self.snapshot < self.watermark:
            raise ConfigurationError(
                f"the snapshot {self.snapshot} lies before the watermark {self.watermark}"
            )

    def split(self, step: timedelta) -> list[LoadWindow]:
        """Split this window into consecutive windows of length ``step``; the last may be shorter."""
        if step <= timedelta(0):
            raise ConfigurationError("a window can only be split by a positive step")
        starts = (
            self.watermark + index * step
            for index in range(math.ceil((self.snapshot - self.watermark) / step))
        )
        return [LoadWindow(start, min(start + step, self.snapshot)) for start in starts]


DEFAULT_PARAMETERS = ModelParameters()
DEFAULT_WINDOW = LoadWindow()
