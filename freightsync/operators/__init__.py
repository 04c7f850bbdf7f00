"""Relational operators: filters, joins, dedup, global positions and run packing."""
