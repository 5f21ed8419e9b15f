"""Readers, sinks and file listings."""
