"""Spatiotemporal taxi demand analysis with PySpark."""

__version__ = "0.1.0"
