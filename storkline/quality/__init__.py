"""Data quality checks for storage zones, deliveries, headers and cell values."""
