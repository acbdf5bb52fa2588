"""Sales data warehouse and data platform monitoring for a cafe chain, built on Spark."""
