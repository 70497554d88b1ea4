"""Batch jobs that write the warehouse's tables."""
