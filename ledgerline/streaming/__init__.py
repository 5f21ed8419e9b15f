"""Structured Streaming loads of the transaction feed."""
