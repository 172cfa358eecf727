"""Incremental versions of the history rollups on Structured Streaming and batch-wise merges."""
