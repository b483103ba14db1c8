"""Whole jobs: read inputs, run operators, write partitioned datasets."""
