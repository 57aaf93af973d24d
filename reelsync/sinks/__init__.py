"""Sinks: keyed tables, cursor storage, bulk files and bulk endpoints."""
