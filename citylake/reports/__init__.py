"""Summary statistics and JSON reports for the taxi fact table."""
