"""Column expressions and type helpers. Nothing here triggers a Spark job."""
