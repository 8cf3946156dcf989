"""Analytical reports. Each takes ``(spark, source)`` and returns a DataFrame."""
