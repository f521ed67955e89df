"""Incremental scoring of newly landed session shards."""
