"""Reconcile worked hours between two systems using Apache Spark."""
