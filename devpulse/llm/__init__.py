"""Preparation of text corpora for training: filtering, deduplication, tokenization, sharding."""
