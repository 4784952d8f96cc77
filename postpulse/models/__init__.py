"""Storage format, inference and training for the sentiment model."""
