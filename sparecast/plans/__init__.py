"""Forecasts and reports implemented as DataFrame transformations."""
