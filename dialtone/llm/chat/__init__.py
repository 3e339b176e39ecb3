"""Conversion of conversations to training text.

``layouts`` normalises records with different schemas into canonical turns, ``template`` formats the
turns with a loss mask, and ``audit`` parses the formatted text for verification.
"""
