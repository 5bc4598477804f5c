"""Tests for the crosstally library."""
