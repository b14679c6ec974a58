"""Reusable DataFrame transformations: key assignment, joins, aggregations and tiling."""
