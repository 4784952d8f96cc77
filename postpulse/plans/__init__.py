"""Batch jobs and reports over a directory of tables."""
