"""Shared test helpers: sample tables, result comparisons and pure-Python reference implementations."""
