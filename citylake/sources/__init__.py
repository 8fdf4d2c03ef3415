"""Input schemas and parsers for raw JSON and CSV payloads."""
