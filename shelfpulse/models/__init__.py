"""Benchmarks, forecasts and estimates that are fitted to the data."""
