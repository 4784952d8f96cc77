"""Readers and writers for tables, topics, landing files and databases."""
