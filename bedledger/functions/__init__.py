"""Column expressions and helpers for cell parsing, bed metrics, text, distances and DataFrames."""
