"""Table lineage, freshness checks, rebuild ordering and build cost attribution."""
