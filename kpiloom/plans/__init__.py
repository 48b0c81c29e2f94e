"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Each ``x_sql`` module holds the DuckDB reference queries used to test the jobs in module ``x``.
"""
