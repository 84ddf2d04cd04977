"""Structured Streaming jobs that keep stored tables up to date.

Each ``*_sql`` module defines the expected final tables of the corresponding job module in DuckDB SQL;
the tests compare the two.
"""
