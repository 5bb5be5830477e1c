"""Data quality checks: primary keys, foreign keys, missing values and source-to-model reconciliation."""
