"""Incremental ingestion of upstream rows into the warehouse: column mappings, lookups, reject rules and audits."""
