"""Detect PII in text with weak supervision, using built-in Spark functions.

``kinds`` defines the entity kinds, ``labelers`` votes on each candidate span, ``model`` learns how
reliable the votes are, and ``spans`` provides the operators.
"""
