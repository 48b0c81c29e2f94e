"""Reusable DataFrame transformations, independent of data sources and sinks."""
