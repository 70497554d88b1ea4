"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive weeks late and must not be dropped, so the queries are stateless and use no watermark.
All state lives in the warehouse tables, and each micro-batch is applied to them as a single load.
"""
