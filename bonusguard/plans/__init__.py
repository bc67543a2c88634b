"""Queries over a folder of input tables: each takes (spark, source_dir) and returns a DataFrame."""
