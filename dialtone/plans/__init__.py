"""Batch jobs. Each takes input and output locations, runs one or all stages, and writes results."""
