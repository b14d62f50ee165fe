"""Reusable DataFrame transformations that the plans are built from."""
