"""Reusable DataFrame operators: reshaping, joins, series, selection, profiles."""
