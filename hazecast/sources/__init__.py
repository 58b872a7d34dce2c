"""Readers that parse the input tables and their raw file formats into typed DataFrames."""
