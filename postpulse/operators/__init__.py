"""Reusable DataFrame operators: de-duplication, windows and ranking."""
