"""Validation, quarantine of rejected rows, and data quality metrics for raw deliveries."""
