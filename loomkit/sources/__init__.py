"""Readers that turn stored data into DataFrames, and writers that store them."""
