"""Language identification with one character-level language model per language."""
