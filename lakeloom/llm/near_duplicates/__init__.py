"""Near-duplicate detection by Order MinHash, verified by banded alignment."""
