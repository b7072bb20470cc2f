"""Jobs for the three medallion layers: ingest into bronze, load into silver, publish into gold."""
