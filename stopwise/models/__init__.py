"""Derived tables: passengers, enriched services, stop facts, and features per service, route, stop and crew."""
