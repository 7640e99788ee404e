"""Preparing text corpora for model training: deduplication, filtering, mixing and packing."""
