"""Input table schemas and readers."""
