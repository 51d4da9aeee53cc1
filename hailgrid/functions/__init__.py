"""Column expressions for grids, timestamps, distances and CSV parsing, without Python UDFs."""
