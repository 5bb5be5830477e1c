"""Operational reports over all services, regardless of status or country."""
