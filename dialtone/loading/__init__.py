"""Conform clean records and run logs to the table schemas, and track each load's changes."""
