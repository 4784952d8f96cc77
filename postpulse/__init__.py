"""Sentiment analysis of social-media posts by subject and location, on Spark tables and streams."""

__version__ = "0.1.0"
