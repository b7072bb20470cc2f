"""Silver jobs: data contracts, watermarks and upserts."""
