"""Readers and writers for text shards, reports, input tables and stored tables."""
