"""Pure transformations that build the star schema from staged events and catalogue records.

Each ``*_candidates`` function returns all candidate rows for a table, with rows that violate a constraint
marked as rejected. This package does not read or write stored tables; ``playmart.jobs`` does that.
"""
