"""Review lists, summaries and pattern analysis for mismatches."""
