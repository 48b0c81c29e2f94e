"""Readers for the input tables, and the flat views that the KPI models describe."""
