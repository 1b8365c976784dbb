"""Warehouse table definitions, expressed as transformations of their input DataFrames."""
