"""Spark ML models trained on past reconciliations, each with its own evaluation metrics."""
