"""Data-quality checks, validation suites, the warehouse audit and result reporting."""
