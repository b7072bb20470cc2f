"""Document quality scoring by weak supervision, with labeling rules weighted by their agreement."""
