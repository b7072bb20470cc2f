"""PII detection and redaction with gradient-boosted trees over candidate spans, using only DataFrame functions."""
