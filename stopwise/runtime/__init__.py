"""Spark runtime utilities for all jobs: session settings, shared scratch space and concurrent job submission."""
