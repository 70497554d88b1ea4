"""Predefined pipelines that run over a directory of Parquet extracts.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables
use a temporary warehouse and return the data read back from it. ``sql/`` holds equivalent DuckDB
queries, which the tests use to compute the expected results.
"""
