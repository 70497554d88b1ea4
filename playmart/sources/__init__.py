"""Readers for the raw inputs: directories of JSON files, JSON path mappings and Parquet extracts."""
