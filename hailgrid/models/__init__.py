"""Demand forecasting and clustering models trained with MLlib."""
