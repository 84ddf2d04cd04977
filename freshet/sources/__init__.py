"""Readers and decoders that turn files, messages and databases into typed DataFrames."""
