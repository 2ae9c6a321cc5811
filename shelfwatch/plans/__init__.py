"""Metrics and reports, each defined as a function that takes the input tables and returns a DataFrame."""
