"""Weighted scores for services, routes, route stops, drivers and operators, and their history."""
