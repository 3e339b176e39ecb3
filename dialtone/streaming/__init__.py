"""Structured Streaming versions of the ingest and load jobs and several reports.

These jobs use no watermarks: corrections arrive weeks late and must always be applied.
State is held in streaming aggregations, which partially aggregate hot keys before the shuffle.
Every sink is idempotent, so replaying a batch after a restart neither loses nor duplicates data.
"""
