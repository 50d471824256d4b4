"""Output tables and saved models."""
