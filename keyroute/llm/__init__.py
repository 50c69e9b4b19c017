"""Preparing text for language-model training: filtering, deduplication, tokens and packing."""
