"""Reusable DataFrame operators: ranking, route statistics, cell reads and merges, layouts, catalog tables."""
