"""Readers and writers for input tables, CSV formats and stored tables."""
