"""Operators: ranking, latest-row selection, column shaping, joins and pivots."""
