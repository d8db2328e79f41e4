"""Preparing text corpora for training: filtering, deduplication, extraction and mixing."""
