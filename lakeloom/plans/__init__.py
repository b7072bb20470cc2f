"""Models for the JSON configuration: ingest specs, data contracts, jobs, rules, reports and access policies."""
