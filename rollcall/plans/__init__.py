"""Compositions of operators that build the warehouse tables."""
