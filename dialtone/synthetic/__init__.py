"""Reproducible test feeds of any size: synthetic calls with realistic data quality issues."""
