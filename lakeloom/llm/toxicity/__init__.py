"""Toxicity scoring with a weighted finite-state grammar over clauses."""
