"""Streaming upkeep of the reporting datasets."""
