"""Resharding with minimal data movement."""
