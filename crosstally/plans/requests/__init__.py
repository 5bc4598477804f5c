"""Self-contained comparison requests and their raw files."""
