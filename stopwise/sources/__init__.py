"""Data sources and sinks: table specs, warehouse tables, seeds and the upstream change feed."""
