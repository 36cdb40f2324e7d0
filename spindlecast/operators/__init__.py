"""Reusable DataFrame transformations for readings, fault records and scores."""
