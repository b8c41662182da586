"""Preparing text corpora for training: filtering, cleaning, deduplicating and mixing documents."""
