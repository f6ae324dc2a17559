"""Reusable DataFrame operators: star joins, latest rows, history, changes, quality, access."""
