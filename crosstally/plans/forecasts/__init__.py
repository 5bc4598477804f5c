"""Suggestions and forecasts from trained models."""
