"""Forecasting, prediction and other models trained on event data."""
