"""Data marts built on the star schema.

Each mart aggregates the records once, with map-side partial aggregation. Labels, shares, ranks
and running totals are then computed on the aggregate, whose cardinality is bounded by the code
lists and the date range rather than by the number of records.
"""
