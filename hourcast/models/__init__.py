"""Forecasting models: one pooled model per user type, trained across all series."""
