"""Storage for tables and documents, including overwrite and merge operations."""
