"""Batch jobs, grouped by the department that consumes their output.

Each ``*_sql`` module contains DuckDB reference queries for its sibling module. The tests compare
their results with the output of the Spark jobs.
"""
