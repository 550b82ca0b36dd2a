"""Readers: Parquet tables, text files and line streams, message topics and
dimension files, each turned into typed DataFrames."""
