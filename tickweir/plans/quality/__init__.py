"""Data quality jobs for the stored ticks."""
