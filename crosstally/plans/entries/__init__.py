"""Reconciliation of hours that arrive as feeds of individual bookings."""
