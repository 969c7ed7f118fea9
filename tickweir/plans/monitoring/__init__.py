"""Monitoring jobs: sample ingestion, dashboard queries and host health."""
