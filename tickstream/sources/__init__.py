"""Readers of the raw inputs: trade file lines, stream records, staged and CSV tables."""
