"""Identity resolution: the mapping between emails and aliases, and its gaps."""
