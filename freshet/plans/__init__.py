"""Batch jobs and reports.

Each ``*_sql`` module holds DuckDB reference queries for the matching job module; the tests compare their results.
"""
