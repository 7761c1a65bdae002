"""Preparing a text corpus for language-model training: extraction, filters, dedup, mixing, shards."""
