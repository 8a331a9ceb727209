"""Preparation of training text: sharding, deduplication, scans, tokens and mixing."""
