"""Readers for topic dumps, raw wire records, registries and landed files."""
