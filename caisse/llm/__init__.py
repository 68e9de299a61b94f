"""Preparing text for language-model training: deduplication, filtering, packing, token files."""
