"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the data directory (see `sources.datasets`) and returns a DataFrame. Dates
default to the planning cycle in `defaults`. Queries that persist tables write them under `output`, which
defaults to a new scratch path in the shared directory.
"""
