"""Shared test helpers: input data, expected results and comparisons."""
