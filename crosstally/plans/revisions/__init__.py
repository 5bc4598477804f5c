"""Upload history: revisions, duplicates and overlaps."""
