"""Reusable DataFrame -> DataFrame operators; column names are parameters where it helps."""
