"""Bronze jobs that ingest landed files and Kafka topics into append-only tables."""
