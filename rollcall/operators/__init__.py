"""Reusable DataFrame operators: cleaning, dedup, joins, counting, checks, disclosure control."""
