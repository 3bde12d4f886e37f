"""Shared test utilities: synthetic data, a Spark session and table comparison helpers."""
