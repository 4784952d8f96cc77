"""Structured Streaming jobs and utilities for replaying stored messages through them."""
