"""Readers and writers for trip tables, raw CSV files, demand files and persisted results."""
