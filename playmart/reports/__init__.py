"""Reports returned as lazily evaluated DataFrames.

``plays`` is the stored fact table or the result of ``playmart.star.fact.plays``. A few reports require matched-record
columns that only the latter has, as noted in their docstrings. ``events`` and ``records`` are staging rows.
"""
