"""Warehouse storage: the star schema, its reports and incrementally merged tables."""
