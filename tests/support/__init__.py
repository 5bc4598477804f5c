"""Test data builders, pure-Python reference implementations of the rules, and result comparison helpers."""
