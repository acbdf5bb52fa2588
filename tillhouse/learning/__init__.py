"""Machine learning models trained on sales data and the query log."""
