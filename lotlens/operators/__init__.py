"""Reusable DataFrame operators: top-1 per group, ordered sequences, as-of join, components."""
