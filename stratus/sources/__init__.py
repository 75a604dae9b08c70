"""Readers of the raw feeds and writers of staged and delimited data."""
